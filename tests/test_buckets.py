"""Merges into a bucketed table, on keys made up for this test."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealerflow.plans.invoice import upsert_lines
from dealerflow.sources.buckets import BucketTable

SCHEMA = "k string, value int, CREATED_BY string, CREATED_DATE long, UPDATED_BY string, UPDATED_DATE long, DELETED_BY string, DELETED_DATE long"


def test_a_small_merge_leaves_other_buckets_alone_and_can_be_repeated(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BucketTable(spark, path, SCHEMA, ["k"], buckets=16)
    assert table.read().count() == 0
    none = F.lit(None)
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, value int").select("k", "value", *[none.cast(t).alias(c) for c, t in (
        x.split() for x in SCHEMA.split(", ")[2:])])
    upsert = lambda run_ms: lambda stored, changes: upsert_lines(stored, changes, ["k"], "me", run_ms)
    first = rows([(f"k{i}", i) for i in range(500)] + [(None, -1), ("k1", 1000)])
    table.merge(first, 1, upsert(10))
    before = {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}
    second = rows([("k1", 7), (None, 8), ("new", 9)])

    def stopped(stored, changes):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.merge(second, 2, stopped)
    assert table.read().count() == 502
    for _ in range(2):
        table.merge(second, 2, upsert(20))
    table.merge(second.limit(0), 3, upsert(30))
    assert {p: p.stat().st_mtime_ns for p in before} == before
    assert len(list(Path(path, "rows/version=2").glob("bucket=*"))) <= 3
    whole = upsert(20)(upsert(10)(first.limit(0), first), second)
    got = table.read()
    assert got.count() == 502 and got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
