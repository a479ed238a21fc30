"""Links between customer records.  Records and contacts are made up for the test."""

from dealerflow.plans.identity import record_links


def test_only_shared_contacts_link_records(spark):
    rows = [("a", "P:1"), ("b", "P:1"), ("c", "P:1"), ("b", "E:x"), ("d", "E:x"), ("e", "P:2"), ("f", None), ("g", None)]
    links = record_links(spark.createDataFrame(rows, "record_id string, contact string"))
    assert sorted(map(tuple, links.collect())) == [("b", "a"), ("c", "a"), ("d", "b")]
