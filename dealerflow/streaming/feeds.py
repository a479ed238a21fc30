"""Structured Streaming versions of the feed jobs.

Delivery files land in a source folder and are read with the feed's declared
schema, oldest file first.  Every query writes through ``foreachBatch`` into a
folder per micro-batch (``batch_id=<n>``) with overwrite, so a batch replayed
after a stop replaces its own output instead of adding to it: together with the
checkpoint this gives each row exactly once.  State that must span batches
(contents already seen, the maintained latest-version table) is itself kept as
per-batch folders, and a batch only reads the state of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dealerflow.checkpoint import cut
from dealerflow.functions.parse import parse_decimal, timestamp_to_utc_date
from dealerflow.functions.text import clean
from dealerflow.operators.lookup import match_earlier
from dealerflow.operators.order import content_key, mark_repeats
from dealerflow.plans import invoice as inv
from dealerflow.plans.common import RUN_TIME_MS, cleaned_feed
from dealerflow.plans.service import RO_KEY
from dealerflow.sources.buckets import BucketTable
from dealerflow.sources.tables import ARRIVAL_ORDER, FEED_COLUMNS, SCHEMAS


def read_feed_stream(spark: SparkSession, source_dir: str, feed: str, files_per_batch: int = 1) -> DataFrame:
    """Delivery files of ``feed`` under ``source_dir`` as a stream, with the declared schema.

    A delivery that comes as several files belongs in one batch; ``files_per_batch`` is then their number.
    """
    return (
        spark.readStream.schema(SCHEMAS[feed])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame | None:
    """Union of the per-batch folders under ``root`` (only batches before ``before`` if given)."""
    try:
        df = spark.read.schema(f"{schema}, batch_id long").parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df if before is None else df.filter(F.col("batch_id") < before)


SEEN_KEY = ("h1", "h2")
SEEN_SCHEMA = "h1 long, h2 long"


# ---------------------------------------------------------------------------
# Invoice verdicts, continuously


def invoice_verdict_stream(
    spark: SparkSession,
    source_dir: str,
    dealer_master: DataFrame,
    invoice_history: DataFrame,
    sink_dir: str,
    checkpoint: str,
    sysdate: int = RUN_TIME_MS,
    files_per_batch: int = 1,
) -> None:
    """Validate invoice delivery files as they arrive; each line's verdict is appended once.

    A line counts as a copy when its cleaned content was seen in an earlier batch
    or earlier in arrival order within its own batch.
    """
    seen_root = f"{sink_dir}/_seen"
    rows_root = f"{sink_dir}/rows"
    names = inv.dealer_names(dealer_master)
    history = cut(inv.comparable_lines(invoice_history))  # aggregated once, not in every batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaned_feed(batch, "invoice_feed").select("*", *content_key(FEED_COLUMNS["invoice_feed"], SEEN_KEY))
        # Cleaning and hashing whole lines is most of the work; the steps below read its result.
        typed = cut(inv.with_types(cleaned).select(*SEEN_KEY, *ARRIVAL_ORDER, *inv.VERDICT_INPUTS))
        lines = mark_repeats(typed, SEEN_KEY, seen=read_batches(spark, seen_root, SEEN_SCHEMA, before=batch_id),
                             look_up=lambda contents: match_earlier(contents, history, inv.MATCH_KEY), look_up_by=inv.MATCH_KEY)
        lines = lines.join(names, "DLR_CODE", "left").withColumn("SYSDATE", F.lit(sysdate).cast("long"))
        verdicts = inv.apply_rules(lines, inv.VERDICT_RULES).select(*inv.VERDICT_COLUMNS)
        verdicts.write.mode("overwrite").parquet(_batch_dir(rows_root, batch_id))
        typed.select(*SEEN_KEY).distinct().write.mode("overwrite").parquet(_batch_dir(seen_root, batch_id))

    run_batches(read_feed_stream(spark, source_dir, "invoice_feed", files_per_batch), checkpoint, handle)


def invoice_stream_output(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = ("src_file string, src_line long, DLR_CODE string, INV_NUMBER string, ITM_LINE_NUM int, "
              "INV_CLOSE_DATE long, CI_INV_CLOSE_DATE long, IsDuplicate string, prc string, rule_ids array<string>")
    return read_batches(spark, f"{sink_dir}/rows", schema).drop("batch_id")


# ---------------------------------------------------------------------------
# Dealer daily invoice totals


TOTALS_SCHEMA = "DLR_CODE string, delivery_day date, lines long, net_price decimal(28,2), finished boolean"


def _daily_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("DLR_CODE", "delivery_day").agg(
        F.sum("lines").alias("lines"), F.sum("net_price").cast("decimal(28,2)").alias("net_price")
    )


def dealer_daily_totals_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Totals of invoice lines and net price per dealer and delivery day, each day's once it is finished.

    A day is finished when a later one has arrived.  Each batch reads only the unfinished totals that
    the batch before it wrote, so its work doesn't grow with the stream.  Lines that arrive after
    their day was finished are written as a further row of that day.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = batch.select(
            clean("DLR_CODE").alias("DLR_CODE"), timestamp_to_utc_date("file_ts").alias("delivery_day"),
            F.lit(1).cast("long").alias("lines"), parse_decimal(clean("ITM_NET_PRICE")).cast("decimal(28,2)").alias("net_price"),
        )
        earlier = read_batches(spark, sink_dir, TOTALS_SCHEMA)
        if earlier is not None:
            unfinished = earlier.filter((F.col("batch_id") == batch_id - 1) & ~F.col("finished"))
            parts = _daily_sums(parts).unionByName(unfinished.drop("batch_id", "finished"))
        latest = parts.agg(F.max("delivery_day").alias("latest"))
        finished = F.coalesce(F.col("delivery_day") < F.col("latest"), F.lit(False))
        totals = _daily_sums(parts).crossJoin(latest).withColumn("finished", finished).drop("latest")
        totals.write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    run_batches(read_feed_stream(spark, source_dir, "invoice_feed", files_per_batch), checkpoint, handle)


def dealer_daily_totals(spark: SparkSession, sink_dir: str, final_only: bool = False) -> DataFrame:
    """Totals of all days; with ``final_only`` just those of finished days."""
    parts = read_batches(spark, sink_dir, TOTALS_SCHEMA)
    counted = F.col("finished")
    if not final_only:
        newest = parts.agg(F.max("batch_id").alias("newest"))
        parts, counted = parts.crossJoin(newest), counted | (F.col("batch_id") == F.col("newest"))
    return _daily_sums(parts.filter(counted))


# ---------------------------------------------------------------------------
# Latest repair-order versions


RO_TABLE_SCHEMA = ("DEALER_CODE string, RO_NUMBER string, src_file string, src_line long, file_ts timestamp, "
                   "RO_CLOSE_DATE string, TOTAL_REPAIR_ORDER_PRICE string, versions long")


def _latest_orders(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row for each repair order: the last to arrive, with the number of all versions."""
    last = F.max(F.struct(*ARRIVAL_ORDER, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE"))
    return stored.unionByName(arrived).groupBy(*RO_KEY).agg(last.alias("m"), F.sum("versions").alias("versions")).select(*RO_KEY, "m.*", "versions")


def _order_table(spark: SparkSession, sink_dir: str) -> BucketTable:
    return BucketTable(spark, sink_dir, RO_TABLE_SCHEMA, RO_KEY)


def repair_order_latest_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Maintain the latest version of each repair order; every batch rewrites only the key buckets that it touches."""
    table = _order_table(spark, sink_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *[clean(k).alias(k) for k in RO_KEY], *ARRIVAL_ORDER, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE", F.lit(1).cast("long").alias("versions"),
        ).dropna(subset=RO_KEY)
        table.merge(rows, batch_id, _latest_orders)

    run_batches(read_feed_stream(spark, source_dir, "repair_order_feed", files_per_batch), checkpoint, handle)


def repair_order_latest_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _order_table(spark, sink_dir).read().drop("file_ts")


# ---------------------------------------------------------------------------
# Sales de-duplication


DEDUP_SCHEMA = "h1 long, h2 long, src_file string, src_line long, DLR_CODE string, DEAL_NUMBER string, VIN string, n long"


def sales_dedup_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Pass on the first row of each distinct raw line content once; count all copies per content."""
    raw_cols = list(FEED_COLUMNS["vehicle_sales_feed"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("*", *content_key(raw_cols, SEEN_KEY))
        ordered = keyed.select(
            "h1", "h2", F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("__a"), "src_file", "src_line",
            "DLR_CODE", "DEAL_NUMBER", "VIN",
        )
        per_content = ordered.groupBy("h1", "h2").agg(
            F.min(F.struct("__a", "src_file", "src_line", "DLR_CODE", "DEAL_NUMBER", "VIN")).alias("f"),
            F.count(F.lit(1)).alias("n"),
        ).select("h1", "h2", "f.src_file", "f.src_line", "f.DLR_CODE", "f.DEAL_NUMBER", "f.VIN", "n")
        prev = read_batches(spark, sink_dir, DEDUP_SCHEMA, before=batch_id)
        if prev is not None:
            seen = prev.filter(F.col("src_file").isNotNull()).select("h1", "h2").distinct()
            fresh = per_content.join(seen, ["h1", "h2"], "left_anti")
            repeats = per_content.join(seen, ["h1", "h2"], "left_semi").select(
                "h1", "h2", *[F.lit(None).cast(t).alias(c) for c, t in
                              (("src_file", "string"), ("src_line", "long"), ("DLR_CODE", "string"),
                               ("DEAL_NUMBER", "string"), ("VIN", "string"))], "n"
            )
            per_content = fresh.unionByName(repeats)
        per_content.write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    run_batches(read_feed_stream(spark, source_dir, "vehicle_sales_feed", files_per_batch), checkpoint, handle)


def sales_dedup_output(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_batches(spark, sink_dir, DEDUP_SCHEMA)
    counts = parts.groupBy("h1", "h2").agg(F.sum("n").alias("copies"))
    firsts = parts.filter(F.col("src_file").isNotNull())
    return firsts.join(counts, ["h1", "h2"]).select("src_file", "src_line", "DLR_CODE", "DEAL_NUMBER", "VIN", "copies")
