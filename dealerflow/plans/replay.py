"""Rebuilding the invoice target from nothing: all deliveries again, one load for each year.

Every load is judged against what the loads before it left, so the result is what yearly loads would have built.
Each writes its accepted lines to a folder of its own; together the folders are the target.  A load counts once the
manifest lists it, so a run that was stopped goes on with the first year that isn't finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import new_folder
from dealerflow.functions.parse import timestamp_to_utc_date
from dealerflow.plans.common import add_audit
from dealerflow.plans.invoice import validate_invoices
from dealerflow.plans.load import LoadRun
from dealerflow.sources.tables import Tables

TARGET = "invoice_lines"
TARGET_SCHEMA = (
    "load_year int, src_file string, src_line long, DLR_CODE string, INV_NUMBER string, INV_CLOSE_DATE long, ITM_PART_NUMBER string, "
    "TRANS_TYPE string, ITM_LINE_NUM int, ITM_QTY double, ITM_NET_PRICE decimal(18,2)"
)


def _stored(spark: SparkSession, out: str, years: list[int]) -> DataFrame:
    """The accepted lines of the given years' loads."""
    if not years:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.schema(TARGET_SCHEMA).parquet(*(f"{out}/targets/{TARGET}/run_id={year}" for year in years))


def replay_invoices(feed: DataFrame, dealer_master: DataFrame, out: str) -> DataFrame:
    """Load ``feed`` year by year of delivery (UTC) into an empty target under ``out``, and return the target.

    Copies are sought within a load.  Across loads, a line with a complete key enters again only with a later close date.
    Years that an earlier call finished aren't loaded again.
    """
    spark = feed.sparkSession
    year = F.year(timestamp_to_utc_date("file_ts"))
    years = sorted(r.year for r in feed.select(year.alias("year")).distinct().collect() if r.year is not None)
    for i, now in enumerate(years):
        run = LoadRun(spark, out, str(now))
        if TARGET in run.finished():
            continue
        begin, end = (F.timestamp_millis(F.unix_date(F.lit(f"{y}-01-01").cast("date")).cast("long") * 86_400_000) for y in (now, now + 1))
        lines = feed.filter((F.col("file_ts") >= begin) & (F.col("file_ts") < end))
        before = _stored(spark, out, years[:i]).withColumn("DELETED_DATE", F.lit(None).cast("long"))
        run.write("status", "invoice_verdicts", add_audit(validate_invoices(lines, dealer_master, before)))
        accepted = run.read("status", "invoice_verdicts").filter("prc = 'SUCCESS'")
        run.write("targets", TARGET, accepted.select(
            F.lit(now).alias("load_year"), "src_file", "src_line", "DLR_CODE", "INV_NUMBER", "INV_CLOSE_DATE", "ITM_PART_NUMBER", "TRANS_TYPE",
            "ITM_LINE_NUM", F.col("ITM_QTY").cast("double").alias("ITM_QTY"), "ITM_NET_PRICE"))
    return _stored(spark, out, years)


def invoice_target_replay(spark: SparkSession, root: str) -> DataFrame:
    """The invoice target as yearly loads of all delivered invoice lines build it from nothing."""
    t = Tables(spark, root)
    return replay_invoices(t.invoice_feed, t.dealer_master, new_folder(spark, "invoice-replay"))
