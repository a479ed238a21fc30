"""Exact duplicates by radix partitioning from the first byte on.

Documents are split into groups by their first bytes, each group by the bytes that follow, and
so on.  A document alone in its group is unique; a group whose texts have ended together holds
equal texts.  The texts themselves are compared, so no digest decides anything.  Each round
reads a longer stretch of bytes than the round before, and only documents that still share
all bytes so far take part, so that few rounds do even for very long texts.

Groups are counted with map-side aggregates and written before they are joined back, so a
text that a third of all documents hold is counted per task and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut

FIRST_BYTES = 256
GROWTH = 16


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def copy_groups(rows: DataFrame) -> DataFrame:
    """(``doc_id``, ``mark``, ``keep_id``, ``group_size``) of the rows whose ``body`` another row shares.

    ``rows``: (``doc_id``, ``mark``, ``body`` binary); ``mark`` is carried along.  ``keep_id`` is
    the smallest ``doc_id`` of the group.  Equal rows of the result are merged.
    """
    found, width = [], FIRST_BYTES
    rows = rows.withColumn("group", F.lit(0).cast("long"))
    while True:
        parts = rows.withColumn("bytes", F.substring("body", 1, width))
        shared = cut(
            parts.groupBy("group", "bytes")
            .agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"))
            .filter("group_size > 1")
            .withColumn("next", F.monotonically_increasing_id())
        )
        together = cut(
            parts.join(shared, ["group", "bytes"]).select(
                "doc_id", "mark", "keep_id", "group_size", F.col("next").alias("group"),
                (F.length("bytes") < width).alias("ended"), F.expr(f"substring(body, {width + 1})").alias("body"),
            )
        )
        found.append(together.filter("ended").select("doc_id", "mark", "keep_id", "group_size"))
        rows = together.filter("not ended").select("doc_id", "mark", "group", "body")
        width *= GROWTH
        if rows.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.distinct()


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), saying which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (smallest ``doc_id`` among equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Texts are equal if they are identical
    once white space is normalised; a null text equals an empty one.  Rows without ``doc_id`` stay
    only if no equal row has one; rows that repeat the smallest ``doc_id`` all stay.
    """
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    marked = text.select("doc_id", F.sha2("text", 256).alias("mark"), F.encode("text", "UTF-8").alias("body"))
    groups = copy_groups(marked).select(F.col("doc_id").alias("id"), F.col("mark").alias("id_mark"), "keep_id", "group_size")
    out = marked.drop("body").join(groups, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("id_mark")), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("mark").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``mark_exact_copies`` doesn't keep; all columns stay."""
    gone = mark_exact_copies(docs).filter("not kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__mark")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.sha2(normalised(docs["text"]), 256) == F.col("__mark"))
    return docs.join(gone, same, "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's ``documents`` table with the copy that stays for it."""
    return mark_exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
