"""Customer profiles on rows made up for these tests, and their totals on the test tables."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dealerflow.plans.customers import build_profiles, business, customer_profiles, last_names, record_id
from dealerflow.plans.identity import customer_identity_clusters
from dealerflow.plans.invoice import invoice_verdicts

from .conftest import data

ROW = "id string, name string, deal string, price decimal(18,2), day long, prc string, src_file string, src_line long, file_ts timestamp"


def test_profiles_count_the_last_accepted_version_for_its_own_cluster(spark):
    at = lambda day: datetime(2020, 1, day)
    deals = spark.createDataFrame([
        (" a", "Old Name", "1", Decimal(5), 10, "SUCCESS", "f", 1, at(1)),
        ("B", "b. two", "1", Decimal(7), 5, "SUCCESS", "f", 2, at(2)),  # a later version, sold to another record
        ("A", "New name ", None, None, 30, "SUCCESS", "f", 3, at(3)),
        ("A", "Also new", None, Decimal(9), None, "REJECTED", "f", 3, at(3)),  # tied on arrival
        ("A", " ", "3", Decimal(2), 20, "SUCCESS", "f", 4, at(4)),
        (None, "Nobody", "4", Decimal(2), 20, "SUCCESS", "f", 5, at(5)),
    ], ROW)
    lines = deals.filter("id = 'B'")
    clusters = spark.createDataFrame([("VS:A", "VS:A"), ("VS:B", "INV:B"), ("INV:B", "INV:B"), ("RO:C", "RO:C")], "record_id string, cluster_id string")
    buyer, account = record_id("VS", "id"), record_id("INV", "id")
    done = business(deals, "deals", buyer, ["deal"], F.col("price"), "day").unionByName(business(lines, "invoice_lines", account, ["deal"], F.col("price"), "day"))
    names = last_names(deals, buyer, "name").unionByName(last_names(lines.withColumn("name", F.lit("B. One")), account, "name"))
    rows = sorted(tuple(r) for r in build_profiles(clusters, done, names).collect())
    assert rows == [
        ("INV:B", "B. ONE", 1, 0, 1, Decimal(7), Decimal(0), Decimal(7), 5),
        ("RO:C", None, 0, 0, 0, Decimal(0), Decimal(0), Decimal(0), None),
        ("VS:A", "ALSO NEW", 2, 0, 0, Decimal(2), Decimal(0), Decimal(0), 30),
    ]


def test_every_identity_has_one_profile(spark):
    root = data("sf0.01")
    profiles = customer_profiles(spark, root).toPandas()
    clusters = customer_identity_clusters(spark, root).select("cluster_id").distinct().toPandas()
    assert sorted(profiles.cluster_id) == sorted(clusters.cluster_id)
    accepted = invoice_verdicts(spark, root).filter("prc = 'SUCCESS'").count()
    assert 0 < profiles.invoice_lines.sum() <= accepted
    assert [str(t) for t in customer_profiles(spark, root).dtypes] == [str((c, t)) for c, t in (
        ("cluster_id", "string"), ("full_name", "string"), ("deals", "bigint"), ("repair_orders", "bigint"), ("invoice_lines", "bigint"),
        ("vehicle_spend", "decimal(28,2)"), ("service_spend", "decimal(28,2)"), ("parts_spend", "decimal(28,2)"), ("last_activity", "bigint"))]
