"""Lookups against master data and earlier targets.

Masters are reduced to one row per key before every join, so a repeated key
in a master never multiplies fact rows.  The joins carry no hints: Spark broadcasts a
side whose size in bytes is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.text import clean
from dealerflow.operators.order import pick_per_key
from dealerflow.sources.tables import ARRIVAL_ORDER


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a master that is unique on ``on``; rows of ``fact`` are never multiplied."""
    return fact.join(dim, on, how)


def match_earlier(rows: DataFrame, earlier: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with the further columns of ``earlier``, which has one row per ``on``.

    Rows with a missing key part match nothing.  There may be very many of them, so they get a
    made-up first key each, which deals them over all tasks of the join.
    """
    missing = reduce(or_, [F.col(k).isNull() for k in on])
    own = F.xxhash64(*[c for c in ARRIVAL_ORDER if c in rows.columns]).cast("string")
    left = rows.withColumn("__first", F.when(missing, own).otherwise(F.col(on[0])))
    right = earlier.withColumnsRenamed({k: f"__e_{k}" for k in on})
    same = [F.col("__first") == F.col(f"__e_{on[0]}"), *[F.col(k) == F.col(f"__e_{k}") for k in on[1:]]]
    return left.join(right, reduce(and_, same, F.col(on[0]).isNotNull()), "left").drop("__first", *[f"__e_{k}" for k in on])


def dealer_names(dealer_master: DataFrame, key: str = "DLR_CODE") -> DataFrame:
    """One row per cleaned dealer code with the smallest non-null cleaned name.

    Codes whose rows all lack a name keep a row with a null ``DLR_NAME``.
    """
    return (
        dealer_master.select(clean("DLR_CODE").alias(key), clean("DLR_NAME").alias("DLR_NAME"))
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("DLR_NAME").alias("DLR_NAME"))
    )


def dealer_rows(dealer_master: DataFrame, *, cleaned: bool, key: str = "DLR_CODE") -> DataFrame:
    """One whole master row per cleaned dealer code.

    A code listed twice keeps its row with the smallest name, nulls last;
    names are compared cleaned when ``cleaned`` (and all values are then
    returned cleaned), else raw.
    """
    cols = [c for c in dealer_master.columns if c != "DLR_CODE"]
    df = dealer_master.withColumn(key, clean("DLR_CODE"))
    if key != "DLR_CODE":
        df = df.drop("DLR_CODE")
    if cleaned:
        df = df.withColumns({c: clean(c) for c in cols if dict(dealer_master.dtypes)[c] == "string"})
    df = df.filter(F.col(key).isNotNull())
    return pick_per_key(df, [key], [F.col("DLR_NAME").isNull(), F.col("DLR_NAME")], largest=False)


def part_numbers(part_master: DataFrame) -> DataFrame:
    """Distinct cleaned catalog part numbers."""
    return part_master.select(clean("PART_NUMBER").alias("PART_NUMBER")).filter(
        F.col("PART_NUMBER").isNotNull()
    ).distinct()
