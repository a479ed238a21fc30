"""From delivered text files to stored targets: read, quarantine, validate, load, and account for every line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut, new_folder
from dealerflow.plans.load import LoadRun, run_daily_load
from dealerflow.sources.delivery import FEEDS, feed_rows, parse_lines, quarantined
from dealerflow.sources.tables import Tables, read_table

#: The status table that each feed's rows end up in.
STATUS_TABLES = ("vehicle_sales_status", "invoice_verdicts", "service_ro_verdicts", "inventory_status", "parts_purchase_status")


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Split delivered ``lines`` into fields, and store every one of them under ``out``.

    Good lines go to ``feeds/<table>``, with the columns of their feed, the others to ``quarantine``.  Raises an error if
    the two don't add up to the lines delivered.  Returns the parsed lines.
    """
    spark = lines.sparkSession
    parsed = cut(parse_lines(lines))
    for _, table in FEEDS.values():
        feed_rows(parsed, table).write.mode("overwrite").parquet(f"{out}/feeds/{table}")
    quarantined(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = sum(spark.read.parquet(f"{out}/{name}").count() for name in ("quarantine", *(f"feeds/{t}" for _, t in FEEDS.values())))
    if stored != (delivered := parsed.count()):
        raise ValueError(f"{delivered} lines were delivered, but {stored} stored")
    return parsed


def load_delivery(lines: DataFrame, data_root: str, out: str, run_id: str) -> DataFrame:
    """One load of delivered text lines, as run ``run_id`` of the loads under ``out``.

    The lines are stored as :func:`ingest` does, under ``deliveries/run_id=<run>``.  Good lines are judged against the masters
    and earlier targets of ``data_root`` (or those that an earlier run left), and status and targets are written as Avro.
    Running the same ``run_id`` again replaces that run alone.

    Returns per ``src_file`` its ``feed`` and how many of its ``lines`` were ``quarantined``, ``accepted`` and ``rejected``.
    """
    spark = lines.sparkSession
    folder = f"{out}/deliveries/run_id={run_id}"
    parsed = ingest(lines, folder)
    feeds = {table: spark.read.parquet(f"{folder}/feeds/{table}") for _, table in FEEDS.values()}
    run_daily_load(spark, data_root, out, run_id, replace=True, feeds=feeds, fmt="avro")
    run = LoadRun(spark, out, run_id, "avro")
    judged = reduce(DataFrame.unionByName, [run.read("status", name).select("src_file", "prc") for name in STATUS_TABLES])
    verdicts = judged.groupBy("src_file").agg(
        F.count_if(F.col("prc") == "SUCCESS").alias("accepted"), F.count_if(F.col("prc") == "REJECTED").alias("rejected"))
    delivered = parsed.groupBy("src_file", "feed").agg(F.count("*").alias("lines"), F.count("error").alias("quarantined"))
    return delivered.join(verdicts, "src_file", "left").na.fill(0, ["accepted", "rejected"]).select(
        "src_file", "feed", "lines", "quarantined", "accepted", "rejected")


def delivery_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the folder's ``delivery_lines`` with its fields or what is wrong with it."""
    lines = read_table(Tables(spark, root).spark, root, "delivery_lines")
    return ingest(lines, new_folder(spark, "delivery-files")).select("src_file", "src_line", "feed", "fields", "error")


def delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """A load of the folder's ``delivery_lines``, accounted for file by file."""
    lines = read_table(Tables(spark, root).spark, root, "delivery_lines")
    return load_delivery(lines, root, new_folder(spark, "delivery-load"), "20250103")
