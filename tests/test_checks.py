"""Column operators, generic checks and history reading on small hand-made tables."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.operators.checks import (
    audit_lookup, audit_runs, audit_schema, count_distinct_keys, count_where, diff_tables, missing_rows,
)
from dealerflow.operators.columns import apply_conversions, apply_schema, denormalize, rename_columns, set_columns
from dealerflow.sources.files import read_history


def test_rename_ignores_absent_columns(spark):
    df = spark.createDataFrame([("a", "b")], "_c0 string, _c1 string")
    assert rename_columns(df, {"_c0": "DLR_CODE", "_c9": "X"}).columns == ["DLR_CODE", "_c1"]


def test_conversions_by_kind(spark):
    df = spark.createDataFrame([("27-FEB-2019", "9/7/2020", "12.50-", "7", "x")], "a string, b string, c string, d string, e string")
    out = apply_conversions(df, {"a": "date", "b": ("date", "M/d/yyyy"), "c": "signed_decimal", "d": "int", "e": "double"}).first()
    assert (out.a, out.b, out.c, out.d, out.e) == (1551225600000, 1599436800000, Decimal("-12.50"), 7, None)


def test_apply_schema_conforms_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("x", "12"), ("y", "zz")], "b string, a string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.LongType())])
    out = apply_schema(df, schema)
    assert out.columns == ["a", "b", "c"]
    assert sorted(((r.a, r.b, r.c) for r in out.collect()), key=lambda t: t[1]) == [(12, "x", None), (None, "y", None)]
    assert set_columns(out, {"c": 5}).first().c == 5


def test_denormalize_never_multiplies_rows(spark):
    facts = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "k string")
    dim = spark.createDataFrame([("k1", "b", 1), ("k1", "a", 2), ("k2", None, 3)], "k string, name string, other int")
    out = sorted((r.k, r.name) for r in denormalize(facts, [(dim, "k", ["name"])]).collect())
    assert out == [("k1", "a"), ("k2", None), ("k3", None)]


def test_counts_and_set_differences(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (2, "b")], "n int, s string")
    c = count_where(df, {"twos": "n = 2", "nulls": F.col("s").isNull()}).first()
    assert (c.rows, c.twos, c.nulls) == (4, 3, 1)
    assert count_distinct_keys(df, ["n", "s"]).first().distinct_keys == 2
    other = spark.createDataFrame([(2, "b"), (2, None)], "n int, s string")
    assert missing_rows(df, other).collect() == [(1, "a")]
    sides = {(r.n, r.side) for r in diff_tables(df, other.union(spark.createDataFrame([(9, "z")], "n int, s string")), ["n", "s"]).collect()}
    assert sides == {(1, "expected_only"), (9, "actual_only")}


def test_lookup_audit_finds_disagreeing_values(spark):
    target = spark.createDataFrame([("d1", "A"), ("d2", "X"), ("d3", None)], "k string, name string")
    dim = spark.createDataFrame([("d1", "A"), ("d2", "B"), ("d3", "C")], "k string, name string")
    assert audit_lookup(target, dim, "k", ["name"]).first().mismatched == 2


def test_schema_audit_reports_each_difference(spark):
    df = spark.createDataFrame([(1, "a", "z")], "b long, a string, extra string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.StringType())])
    found = {(r.column_name, r.finding) for r in audit_schema(df, schema).collect()}
    assert found == {("a", "position"), ("b", "type"), ("c", "missing"), ("extra", "extra")}


def test_run_audit_checks_stamps(spark):
    rows = [("r1", 10), ("r1", 10), ("r2", 20), ("r2", 21), ("r3", 15)]
    out = {r.run_id: (r.single_stamp, r.later_than_previous)
           for r in audit_runs(spark.createDataFrame(rows, "run_id string, UPDATED_DATE long")).collect()}
    assert out == {"r1": (True, True), "r2": (False, True), "r3": (True, False)}


def test_missing_history_is_an_empty_table(spark):
    schema = T.StructType([T.StructField("k", T.StringType())])
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/never-written"
    assert read_history(spark, missing, schema).count() == 0
