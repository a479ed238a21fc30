"""Operators on small hand-made tables, including hot groups and exact copies."""

import pytest
from datetime import datetime

from pyspark.sql import functions as F

from dealerflow.operators.graph import connected_components
from dealerflow.operators.lookup import dealer_names, lookup, match_earlier
from dealerflow.operators.order import content_key, latest_per_key, mark_copies, mark_repeats, pick_per_key
from dealerflow.operators.rules import NOTE, SET, Rule, apply_rules

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 1, 2)


def feed(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, src_file string, src_line long, file_ts timestamp")


def test_mark_copies_keeps_rows_and_flags_all_but_first(spark):
    rows = [
        ("x", "1", "f1", 2, T0),
        ("x", "1", "f1", 1, T0),   # first arrival of the copy group
        ("x", "1", "f2", 1, T1),
        ("x", "1", "f2", 1, T1),   # same line of a file delivered twice
        ("y", None, "f1", 3, T0),
        ("y", None, "f2", 2, T1),  # nulls compare equal
        ("z", "1", "f1", 4, T0),
    ]
    out = mark_copies(feed(spark, rows), ["a", "b"], copies="copies").collect()
    assert len(out) == len(rows)
    firsts = {(r.a, r.src_file, r.src_line) for r in out if r.IsDuplicate == "N"}
    assert firsts == {("x", "f1", 1), ("y", "f1", 3), ("z", "f1", 4)}
    assert sorted(r.copies for r in out if r.a == "x") == [4, 4, 4, 4]


def test_mark_repeats_flags_contents_that_were_seen_earlier(spark):
    key = ("k1", "k2")
    rows = [("x", "1", "f2", 1, T1), ("y", None, "f2", 2, T1), ("y", None, "f2", 3, T1), ("z", "1", "f2", 4, T1)]
    earlier = [("x", "1", "f1", 1, T0), ("x", "1", "f1", 2, T0), ("w", "1", "f1", 3, T0)]
    keyed, seen = (feed(spark, r).select("*", *content_key(["a", "b"], key)) for r in (rows, earlier))
    out = mark_repeats(keyed, key, seen=seen)
    assert out.columns == [*keyed.columns, "IsDuplicate"]
    assert sorted((r.src_line, r.IsDuplicate) for r in out.collect()) == [(1, "Y"), (2, "N"), (3, "Y"), (4, "N")]


def test_looking_up_by_content_shuffles_whole_rows_once(spark, shuffled_joins):
    key = ("k1", "k2")
    rows = [("x", "1", "f", 1, T0), ("x", "1", "f", 2, T0), ("y", "1", "f", 3, T0), (None, "1", "f", 4, T0), (None, "1", "f", 4, T0)]
    keyed = feed(spark, rows).withColumn("rest", F.concat("src_file", "src_line")).select("*", *content_key(["a", "b"], key))
    earlier = spark.createDataFrame([("x", 7), ("z", 8)], "a string, found int")
    out = mark_repeats(keyed, key, look_up=lambda contents: match_earlier(contents, earlier, ["a"]), look_up_by=["a"])
    assert out.columns == [*keyed.columns, "IsDuplicate", "found"]
    assert sorted((r.src_line, r.rest, r.IsDuplicate, r.found) for r in out.collect()) == [
        (1, "f1", "N", 7), (2, "f2", "Y", 7), (3, "f3", "N", None), (4, "f4", "N", None), (4, "f4", "Y", None)]


def test_mark_copies_identical_first_rows_give_one_original(spark):
    rows = [("x", "1", "f1", 1, T0)] * 5
    out = mark_copies(feed(spark, rows), ["a", "b"]).collect()
    assert sorted(r.IsDuplicate for r in out) == ["N", "Y", "Y", "Y", "Y"]


def test_a_value_moved_to_the_next_column_makes_no_copy(spark):
    rows = [("LEE", None, "f", 1, T0), (None, "LEE", "f", 2, T0), (None, None, "f", 3, T0), ("LEE", None, "f", 4, T0)]
    out = mark_copies(feed(spark, rows), ["a", "b"]).collect()
    assert {r.src_line: r.IsDuplicate for r in out} == {1: "N", 2: "N", 3: "N", 4: "Y"}
    keys = feed(spark, rows).select(*content_key(["a", "b"])).distinct()
    assert keys.count() == 3  # streams recognise content by the same key


def test_mark_copies_handles_a_hot_group(spark):
    df = spark.range(20000).select(
        F.lit("hot").alias("a"), F.lit("1").alias("b"), F.lit("f").alias("src_file"),
        F.col("id").alias("src_line"), F.lit(T0).cast("timestamp").alias("file_ts"),
    )
    out = mark_copies(df, ["a", "b"]).groupBy("IsDuplicate").count().collect()
    assert {r.IsDuplicate: r["count"] for r in out} == {"N": 1, "Y": 19999}


def test_latest_per_key_counts_versions_and_groups_null_keys(spark):
    rows = [("k", "old", "f1", 1, T0), ("k", "new", "f2", 1, T1), (None, "n1", "f1", 2, T0), (None, "n2", "f1", 3, T0)]
    out = {r.a: r for r in latest_per_key(feed(spark, rows), ["a"], count_as="versions").collect()}
    assert out["k"].b == "new" and out["k"].versions == 2
    assert out[None].b == "n2" and out[None].versions == 2


def test_pick_per_key_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([("k", None), ("k", "B"), ("k", "A")], "k string, name string")
    out = pick_per_key(df, ["k"], [F.col("name").isNull(), F.col("name")], largest=False).collect()
    assert out[0].name == "A"


def test_rules_null_predicate_does_not_fire_and_last_set_wins(spark):
    df = spark.createDataFrame([(5, None, "x"), (-1, 2, "x"), (None, None, "x")], "q int, r int, flag string")
    rules = [
        Rule("R02", "q < 0", "negative"),
        Rule("R01", "r > 1", "big r", NOTE),
        Rule("R03", "q < 10", "set a", SET, "flag", "'A'"),
        Rule("R04", "q < 0", "set b", SET, "flag", "'B'"),
    ]
    out = apply_rules(df, rules).orderBy(F.col("q").asc_nulls_last()).collect()
    assert [r.rule_ids for r in out] == [["R01", "R02", "R03", "R04"], ["R03"], []]
    assert [r.prc for r in out] == ["REJECTED", "SUCCESS", "SUCCESS"]
    assert [r.flag for r in out] == ["B", "A", "x"]
    assert out[0].inference == "negative big r set a set b"


def test_dealer_lookup_never_multiplies_rows(spark):
    master = spark.createDataFrame(
        [(" d1 ", "Beta"), ("D1", "alpha"), ("D2", None)], "DLR_CODE string, DLR_NAME string"
    )
    facts = spark.createDataFrame([("D1",), ("D1",), ("D2",), ("D3",)], "DLR_CODE string")
    out = lookup(facts, dealer_names(master), "DLR_CODE").collect()
    assert len(out) == 4
    names = sorted((r.DLR_CODE, r.DLR_NAME) for r in out)
    assert names == [("D1", "ALPHA"), ("D1", "ALPHA"), ("D2", None), ("D3", None)]


def test_connected_components_on_a_chain_and_a_singleton(spark):
    nodes = spark.createDataFrame([(n, n) for n in ["e", "d", "c", "b", "a", "z"]], "node string, label string")
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("b", "a")], "src string, dst string")
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert out == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z"}


def test_connected_components_connector_nodes_do_not_name_groups(spark):
    nodes = spark.createDataFrame([("r2", "r2"), ("r1", "r1"), ("#p", None)], "node string, label string")
    edges = spark.createDataFrame([("r1", "#p"), ("r2", "#p")], "src string, dst string")
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert out["r1"] == out["r2"] == "r1"


@pytest.mark.parametrize("length", [130, 1000])
def test_connected_components_on_long_descending_chains(spark, length):
    ids = [0, *range(length - 1, 0, -1)]
    nodes = spark.createDataFrame([(i, i) for i in ids], "node long, label long")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}


def test_lookup_gives_the_same_rows_by_broadcast_and_by_shuffle(spark):
    master = spark.createDataFrame([("D1", "A"), ("D2", "B")], "DLR_CODE string, DLR_NAME string")
    facts = spark.createDataFrame([("D1",), ("D3",), (None,)], "DLR_CODE string")
    small = sorted(map(tuple, lookup(facts, master.hint("broadcast"), "DLR_CODE").collect()), key=str)
    large = sorted(map(tuple, lookup(facts, master.hint("merge"), "DLR_CODE").collect()), key=str)
    assert small == large == [("D1", "A"), ("D3", None), (None, None)]


def test_match_earlier_finds_whole_keys_only_and_keeps_every_row(spark):
    earlier = spark.createDataFrame([("x", "1", 7), ("x", None, 8), (None, "1", 9)], "a string, b string, found int")
    rows = [("x", "1", "f", 1, T0), ("x", None, "f", 2, T0), (None, "1", "f", 3, T0), (None, None, "f", 4, T0), ("y", "1", "f", 5, T0)]
    out = match_earlier(feed(spark, rows), earlier, ["a", "b"])
    assert out.columns == ["a", "b", "src_file", "src_line", "file_ts", "found"]
    assert {r.src_line: r.found for r in out.collect()} == {1: 7, 2: None, 3: None, 4: None, 5: None}


def rows_in_largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables: by shuffle, into partitions that stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def half_alike(spark, value):
    """20,000 rows, half of which have ``value`` in ``a``."""
    return spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(value)).otherwise(F.col("id").cast("string")).alias("a"), F.lit("1").alias("b"),
        F.lit("f").alias("src_file"), F.col("id").alias("src_line"), F.lit(T0).cast("timestamp").alias("file_ts"),
    )


def test_no_task_gets_a_hot_copy_group_or_all_rows_without_a_key(spark, shuffled_joins):
    marked = mark_copies(half_alike(spark, "hot"), ["a", "b"])
    assert marked.filter("IsDuplicate = 'N'").count() == 10001
    assert rows_in_largest_task(marked) < 5000  # 8 tasks, 2,500 rows each on average
    earlier = spark.createDataFrame([("1", "1", 7)], "a string, b string, found int")
    assert rows_in_largest_task(match_earlier(half_alike(spark, None), earlier, ["a", "b"])) < 5000


def test_copy_marking_reads_only_the_columns_asked_for(spark):
    df = half_alike(spark, "hot").withColumn("unread", F.upper(F.col("a")))
    plan = mark_copies(df, ["a", "b"]).select("src_line", "IsDuplicate")._jdf.queryExecution().optimizedPlan().toString()
    assert "unread" not in plan


def test_consecutive_changes_spreads_a_hot_key_over_partitions(spark):
    from dealerflow.operators.sequence import consecutive_changes

    rows = [("hot", None, i, f"v{i // 2}") for i in range(3000)]
    rows += [("k1", "a", 1, "x"), ("k1", "a", 2, "y"), (None, None, 1, "n"), (None, None, 2, "n")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, seq long, val string")
    out = consecutive_changes(df, ["k1", "k2"], ["seq"], ["val"], partitions=8)
    got = {(r.k1, r.seq): (r.version, r.changed_columns) for r in out.collect()}
    for i in range(3000):
        expected = None if i == 0 else (["val"] if i % 2 == 0 else [])
        assert got[("hot", i)] == (i + 1, expected)
    assert got[("k1", 2)] == (2, ["val"]) and got[(None, 2)] == (2, [])
