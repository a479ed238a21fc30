"""Arrival order, latest-row selection and duplicate marking.

Feeds arrive as files; "latest" means last in arrival order
(``file_ts, src_file, src_line``).  The operators here avoid windows over
business keys wherever the result is one row per key: an aggregate of
``max(struct(order..., row))`` is combined map-side, so a hot key (one dealer or
one group of copies holding a large share of all rows) never has to be sorted
in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.sources.tables import ARRIVAL_ORDER

_ROW = "__row"
_ORD = "__ord"
SHARES = 64


def arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    *,
    largest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys`` group: the row whose ``order`` tuple is greatest (or smallest).

    Null key parts form their own group.  Within ``order`` a null sorts lowest,
    so with ``largest=True`` any non-null value beats null.  Ties on the whole
    ``order`` tuple are broken on the remaining columns, which keeps the result
    deterministic.  Optionally adds the group's row count as ``count_as``.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias(_ORD),
        F.struct(*[F.col(c) for c in payload]).alias(_ROW),
    )
    agg = (F.max if largest else F.min)(packed).alias("__pick")
    aggs = [agg] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__pick.{_ROW}.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The row last in arrival order per key (rows tied on arrival are identical copies)."""
    return pick_per_key(df, keys, [F.col(c) for c in ARRIVAL_ORDER], largest=True, count_as=count_as)


def content_key(columns: Sequence[str], names: tuple[str, str] = ("__h1", "__h2")) -> list[Column]:
    """A 128-bit digest of the listed columns as two 64-bit hashes.

    Equal values give equal keys, nulls counting as equal.  Spark's hash skips nulls, so each column
    is hashed together with whether it is null; a value that moved to the next column then gives
    another key.  Fixed-width, so grouping and joining on it stay cheap.
    """
    cols = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*cols).alias(names[0]), F.xxhash64(F.lit("\u0001"), *cols).alias(names[1])]


def mark_copies(
    df: DataFrame,
    content: Sequence[str],
    *,
    flag: str = "IsDuplicate",
    copies: str | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Flag every row whose ``content`` repeats an earlier row; keep all rows.

    Exactly one row per copy group, the first in ``order``, gets ``'N'``; all
    others ``'Y'``, also those tied with it on ``order``.

    A copy group is dealt over ``SHARES`` shares by arrival, so a group that holds a
    large part of all rows spreads over many tasks.  Each share's first arrival and size are
    combined per group in narrow aggregates and joined back to the share's rows.  Full
    rows are shuffled once, with only the columns that later steps read.
    """
    key = ("__h1", "__h2")
    return mark_repeats(df.select("*", *content_key(content, key)), key, flag=flag, copies=copies, order=order).drop(*key)


def mark_repeats(
    df: DataFrame,
    key: Sequence[str],
    *,
    flag: str = "IsDuplicate",
    copies: str | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    seen: DataFrame | None = None,
    look_up: Callable[[DataFrame], DataFrame] | None = None,
    look_up_by: Sequence[str] = (),
) -> DataFrame:
    """``mark_copies`` for rows that carry their ``content_key`` in the columns ``key``.

    Rows whose key is in ``seen`` are all copies.  Only one narrow row for each group meets ``seen``.

    ``look_up`` adds columns to rows that have the columns ``look_up_by``, a part of the content, and ``order``.  It also gets only one
    narrow row for each group, so full rows needn't be shuffled again for it.
    """
    share = F.pmod(F.xxhash64(*order), F.lit(SHARES)).alias("__share")
    dealt = df.select("*", share)
    same = [F.min(c).alias(c) for c in look_up_by]
    shares = dealt.groupBy(*key, "__share").agg(F.min(F.struct(*order)).alias("__first"), F.count("*").alias("__n"), *same)
    groups = shares.groupBy(*key).agg(
        F.min("__first").alias("__first"), F.sum("__n").alias("__copies"), F.collect_list("__share").alias("__shares"), *same)
    found = []
    if look_up:
        plain = groups.select("*", "__first.*").withColumnRenamed("__first", "__begin")
        looked_up = look_up(plain)
        found = [c for c in looked_up.columns if c not in plain.columns]
        groups = looked_up.select(*key, F.col("__begin").alias("__first"), "__copies", "__shares", *found)
    if seen is not None:
        old = seen.select(*key).distinct().withColumn("__old", F.lit(True))
        groups = groups.join(old, list(key), "left").withColumn("__first", F.when(F.col("__old").isNull(), F.col("__first")))
    groups = groups.select(*key, "__first", "__copies", F.explode("__shares").alias("__share"), *found)
    ties = Window.partitionBy(*key, "__share", *order).orderBy(F.lit(0))
    numbered = dealt.repartition(*key, "__share").withColumn("__tie", F.row_number().over(ties))
    is_first = (F.struct(*order) == F.col("__first")) & (F.col("__tie") == 1)
    return numbered.join(groups, [*key, "__share"]).select(
        *df.columns,
        F.when(is_first, F.lit("N")).otherwise(F.lit("Y")).alias(flag),
        *([F.col("__copies").alias(copies)] if copies else []),
        *found,
    )


def first_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_as: str) -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w)).filter(F.col(rank_as) <= k)
