"""Round trips through delimited text, Avro and run folders."""

import tempfile

from pyspark.sql import functions as F

from dealerflow.plans import audits, vehicle_sales
from dealerflow.sources.files import read_avro, read_delimited, read_status, write_avro, write_delimited, write_status

from .conftest import data


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_delimited_feed_round_trip(spark):
    feed = spark.read.parquet(data("sf0.001") + "/parts_purchase_feed.parquet").drop("src_file", "src_line", "file_ts")
    path = scratch() + "/purchases"
    write_delimited(feed, path, sep="|")
    back = read_delimited(spark, path, "parts_purchase_feed", sep="|")
    blank_to_null = {c: F.nullif(F.col(c), F.lit("")) for c in feed.columns}
    got = back.drop("src_file", "file_ts").withColumns(blank_to_null)
    want = feed.withColumns(blank_to_null)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert back.filter(F.col("src_file").isNull() | F.col("file_ts").isNull()).count() == 0


def test_status_export_reads_back(spark):
    rows = audits.status_csv_export(spark, data("sf0.001"))
    path = scratch() + "/export"
    write_delimited(rows, path)
    schema = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
    back = spark.read.schema(schema).csv(path)
    fixed = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, t in rows.dtypes if t == "string"})
    assert back.exceptAll(fixed).count() == 0 and fixed.exceptAll(back).count() == 0


def test_avro_and_run_folders(spark):
    status = vehicle_sales.vehicle_sales_status(spark, data("sf0.001")).drop("rule_ids")
    root = scratch() + "/status"
    write_status(status, root, "r1", fmt="avro")
    write_status(status.limit(3), root, "r2", fmt="avro")
    write_status(status.limit(5), root, "r2", fmt="avro")
    assert read_status(spark, root, "r1", fmt="avro").count() == status.count()
    counts = {r.run_id: r["count"] for r in read_status(spark, root, fmt="avro").groupBy("run_id").count().collect()}
    assert counts == {"r1": status.count(), "r2": 5}
    path = scratch() + "/avro"
    write_avro(status, path)
    assert read_avro(spark, path).exceptAll(status).count() == 0
