"""Numbering and diffing consecutive rows of a key, without sending a whole key to one task.

Rows are range-partitioned on (key, order), so a key with a very large share
of all rows is spread over many partitions in order.  Within each partition
the previous row and the row's position among its key come from windows over
that partition only.  Two small tables, one row per partition, then stitch the
partitions together: the last row of each partition (the predecessor of the
next partition's first row) and, for keys that continue across partitions,
how many of their rows earlier partitions hold.  The range-partitioned rows are
checkpointed (or cached when the session names no checkpoint folder) so that all
of these steps see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut

_PID = "__pid"


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def consecutive_changes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str],
    *,
    partitions: int | None = None,
    version: str = "version",
    changed: str = "changed_columns",
) -> DataFrame:
    """Every row with its 1-based position among its key's rows in ``order`` and the names (ascending)
    of ``compare`` columns that differ from the previous row of the key (null when it is the first).

    Keys compare null-safe.  Rows must be unique on ``keys`` + ``order``.
    """
    keys, order, compare = list(keys), list(order), list(compare)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = list(dict.fromkeys(compare + keys))
    sort_cols = keys + order

    # Range boundaries come from sampling and may differ between executions, so the partitioned
    # rows are materialized once and every step below reads the same partitions.
    parted = cut(df.repartitionByRange(n, *sort_cols).withColumn(_PID, F.spark_partition_id()))
    in_part = Window.partitionBy(_PID).orderBy(*sort_cols)
    in_key = Window.partitionBy(_PID, *keys).orderBy(*order)
    local = parted.withColumns(
        {
            "__row_in_part": F.row_number().over(in_part),
            "__local_no": F.row_number().over(in_key),
            **{f"__p_{c}": F.lag(c).over(in_part) for c in carried},
        }
    )

    # Last row of every non-empty partition, and the previous partition's last row for each partition.
    fields = sort_cols + [c for c in carried if c not in sort_cols]
    last = parted.groupBy(_PID).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__last"))
    prev_last = last.select(
        F.col(_PID).alias("__b_pid"), F.lag("__last").over(Window.orderBy(_PID)).alias("__prev_last")
    )
    boundary = F.broadcast(prev_last)  # one row per partition

    # Rows per (partition, key) for keys that open a partition; earlier partitions' counts give offsets.
    # A partition has one such key and ends with at most one more, which bounds both broadcasts.
    opening = local.filter(F.col("__row_in_part") == 1).select(_PID, *keys)
    open_keys = opening.select(*[F.col(k).alias(f"__ok_{k}") for k in keys]).distinct()
    spanning = parted.join(
        F.broadcast(open_keys), [F.col(k).eqNullSafe(F.col(f"__ok_{k}")) for k in keys], "left_semi"
    )
    per_part = spanning.groupBy(_PID, *keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(F.col(_PID).alias("__o_pid"), *[F.col(k).alias(f"__o_{k}") for k in keys], "__offset")
    offsets = F.broadcast(offsets)

    with_boundary = local.join(boundary, F.col(_PID) == F.col("__b_pid"), "left").drop("__b_pid")
    first_in_part = F.col("__row_in_part") == 1
    prev_from_boundary = {c: F.col(f"__prev_last.{c}") for c in carried}
    for c in carried:
        with_boundary = with_boundary.withColumn(
            f"__p_{c}", F.when(first_in_part, prev_from_boundary[c]).otherwise(F.col(f"__p_{c}"))
        )
    has_prev = F.when(first_in_part, F.col("__prev_last").isNotNull()).otherwise(F.lit(True))
    same_key = has_prev & _same(keys, "", "__p_")

    cond = [F.col(_PID) == F.col("__o_pid")] + [F.col(k).eqNullSafe(F.col(f"__o_{k}")) for k in keys]
    numbered = with_boundary.join(offsets, cond, "left")
    pos = (F.col("__local_no") + F.coalesce(F.col("__offset"), F.lit(0))).cast("int")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__p_{c}")), F.lit(c)) for c in sorted(compare)]),
        lambda x: x.isNotNull(),
    )
    out = numbered.withColumns({version: pos, changed: F.when(same_key, diffs)})
    return out.select(*df.columns, version, changed)
