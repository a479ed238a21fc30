"""Stored column profiles of the feeds, by month of delivery.

A profile holds counts and, for the distinct values, a HyperLogLog sketch.  Both can be added up, so profiles of several deliveries
combine to those of a month, and those of months to running ones, while the delivered rows are read only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import new_folder
from dealerflow.functions.parse import timestamp_to_utc_date
from dealerflow.sources.files import read_status, write_status
from dealerflow.sources.tables import FEED_COLUMNS, Tables

PRECISION = 14  # 2**14 registers: a standard error of 0.8 %, in 16 kB


def profile(delivery: DataFrame, feed: str) -> DataFrame:
    """One row for each column and month of ``file_ts`` (UTC): ``rows``, ``nulls`` and a sketch of the distinct ``values``.

    Rows without ``file_ts`` belong to no month and are left out.
    """
    def of(name: str):
        c = F.col(name)  # hashed, as a sketch would pass over empty text
        hashed = F.when(c.isNotNull(), F.xxhash64(c))
        return F.struct(F.lit(name).alias("column_name"), F.count_if(c.isNull()).alias("nulls"), F.hll_sketch_agg(hashed, PRECISION).alias("values"))

    month = F.date_format(timestamp_to_utc_date("file_ts"), "yyyyMM").alias("month")
    by_month = delivery.filter("file_ts is not null").groupBy(month).agg(
        F.count("*").alias("rows"), F.array(*map(of, [*FEED_COLUMNS[feed], "src_file"])).alias("columns"))
    return by_month.select(F.lit(feed).alias("feed"), "month", "rows", F.inline("columns"))


def save_profiles(deliveries: Mapping[str, DataFrame], store: str, run_id: str) -> None:
    """Profile new ``deliveries`` (rows by feed name) and keep the result in ``store``; a repeated run replaces its own."""
    write_status(reduce(DataFrame.unionByName, [profile(rows, feed) for feed, rows in deliveries.items()]), store, run_id)


def running_profiles(spark: SparkSession, store: str) -> DataFrame:
    """Profiles of each month, and distinct values up to it, combined from all runs in ``store``."""
    months = read_status(spark, store).groupBy("feed", "column_name", "month").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("values").alias("values"))
    to_date = Window.partitionBy("feed", "column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("all_values", F.hll_union_agg("values").over(to_date)).select(
        "feed", "column_name", "month", "rows", "nulls", F.hll_sketch_estimate("values").cast("double").alias("distinct_values"),
        F.hll_sketch_estimate("all_values").cast("double").alias("distinct_to_date"))


def feed_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles of all feeds by month of delivery, with the distinct values seen so far."""
    t = Tables(spark, root)
    store = new_folder(spark, "feed-profiles")
    save_profiles({feed: getattr(t, feed) for feed in FEED_COLUMNS}, store, "ALL")
    return running_profiles(spark, store)
