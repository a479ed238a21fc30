"""Delivery files: headerless text lines of all five feeds, split into fields by layout.

``|`` ends a field.  A field that starts with ``"`` is quoted: it runs to the next ``"`` that isn't doubled,
may hold ``|``, and ``""`` in it stands for ``"``.  Elsewhere ``"`` is an ordinary character.  A line that doesn't fit
is never dropped or cut to size; it keeps the reason why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.sources.tables import DELIVERY_COLUMNS, FEED_COLUMNS

#: Feeds by the beginning of their files' names: name and table.
FEEDS = {
    "VS": ("vehicle_sales", "vehicle_sales_feed"),
    "INV": ("invoice", "invoice_feed"),
    "SRV": ("service", "repair_order_feed"),
    "INVT": ("inventory", "inventory_feed"),
    "DPR": ("parts_purchase", "parts_purchase_feed"),
}
# One field with its end.  The quantifiers never give back what they matched, so long fields need no stack.
_FIELD = r'("(?:[^"]++|"")*+"|(?!")[^|]*+)\|'
_LINE = rf"\A(?:{_FIELD.replace('(', '(?:', 1)})*+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, numbered from 1 in each file: ``src_file``, ``src_line``, ``file_ts``, ``line``.

    ``file_ts`` is the file's modification time.  Large files are read in splits by many tasks.  Lines are counted per
    split, and a line's number is its place in the split after the lines of the splits before it.  A carriage return stays at
    its line's end.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("file_ts"), F.col("_metadata.file_block_start").alias("begin"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines = cut(raw)  # places may differ when files are read again
    splits = lines.groupBy("path", "begin").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "begin", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["path", "begin"]).select("src_file", (F.col("place") + F.col("offset")).alias("src_line"), "file_ts", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``src_file``, ``src_line``, ``file_ts``, ``line``) with ``feed``, ``fields`` and ``error``.

    ``feed`` follows from ``src_file`` up to its first ``_``.  One carriage return at a line's end is dropped.  ``fields`` has
    the values in order, untrimmed, empty ones null.  ``error`` is the first that applies: ``unknown_feed``; ``blank`` for a
    null or empty line or one of spaces only; ``bad_quote`` for a quoted field that isn't closed, or goes on after its
    closing quote; ``field_count`` for another number of fields than the feed's layout has.  With an error, ``fields`` is null.
    """
    prefix = F.substring_index("src_file", "_", 1)
    feed = F.coalesce(*[F.when(prefix == p, F.lit(name)) for p, (name, _) in FEEDS.items()])
    width = F.coalesce(*[F.when(prefix == p, F.lit(len(FEED_COLUMNS[table]))) for p, (_, table) in FEEDS.items()])
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.regexp_extract_all(F.concat("__text", F.lit("|")), F.lit(_FIELD), F.lit(1))
    split = lines.withColumns({"feed": feed, "__width": width, "__text": text}).withColumn("__fields", fields)
    error = (
        F.when(F.col("feed").isNull(), "unknown_feed")
        .when(F.col("__text").isNull() | (F.trim("__text") == ""), "blank")
        .when(~F.concat("__text", F.lit("|")).rlike(_LINE), "bad_quote")
        .when(F.size("__fields") != F.col("__width"), "field_count")
    )
    values = F.expr("""transform(__fields, f -> nullif(
        if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f), ''))""")
    out = split.withColumn("error", error).withColumn("fields", F.when(F.col("error").isNull(), values))
    return out.drop("__width", "__text", "__fields")


def feed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The good lines of one feed (by its table's name) as rows of that table: its layout's columns and the delivery columns."""
    name = next(name for name, t in FEEDS.values() if t == table)
    good = parsed.filter((F.col("feed") == name) & F.col("error").isNull())
    return good.select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(FEED_COLUMNS[table])], *DELIVERY_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The lines that don't fit, as delivered, with their error."""
    return parsed.filter(F.col("error").isNotNull()).select(*DELIVERY_COLUMNS, "feed", "error", "line")
