"""Generic checks that return findings as DataFrames: counts, set differences, rule audits,
lookup audits, schema audits and run-to-run audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.operators.rules import REJECT, Rule


def _inline(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*rows).alias("__a")).select(F.inline("__a"))


def count_where(df: DataFrame, predicates: Mapping[str, str | Column]) -> DataFrame:
    """Row count and one filtered count per named predicate, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, p in predicates.items():
        aggs.append(F.count_if(F.expr(p) if isinstance(p, str) else p).alias(name))
    return df.agg(*aggs)


def count_distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct key tuples; tuples with a null part are not counted."""
    return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"))


def missing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (positional columns, nulls equal)."""
    return left.subtract(right)


def diff_tables(expected: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` present on one side only, tagged ``expected_only`` or ``actual_only``."""
    e = expected.select(*cols)
    a = actual.select(*cols)
    return missing_rows(e, a).withColumn("side", F.lit("expected_only")).unionByName(
        missing_rows(a, e).withColumn("side", F.lit("actual_only"))
    )


def audit_rules(status: DataFrame, rules: Sequence[Rule], rule_ids: str = "rule_ids", prc: str = "prc") -> DataFrame:
    """Per rule: rows meeting its predicate, rows carrying its id, rows where exactly one holds,
    and carrying rows that were rejected.  Predicates are evaluated on the status row."""
    rows = []
    for r in rules:
        pred = F.coalesce(F.expr(r.predicate), F.lit(False))
        flagged = F.array_contains(rule_ids, r.rule_id)
        rows.append(F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.action == REJECT).alias("rejects"),
            F.count_if(pred).alias("predicate_rows"),
            F.count_if(flagged).alias("flagged_rows"),
            F.count_if(pred != flagged).alias("mismatched_rows"),
            F.count_if(flagged & (F.col(prc) == "REJECTED")).alias("rejected_rows"),
        ))
    return _inline(status, rows)


def audit_lookup(target: DataFrame, dim: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per denormalized column, target rows whose value disagrees with a matching master row."""
    keys = [key] if isinstance(key, str) else list(key)
    d = dim.select(*keys, *[F.col(c).alias(f"__m_{c}") for c in cols])
    joined = target.select(*keys, *cols).join(d, keys, "inner")
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(~F.col(c).eqNullSafe(F.col(f"__m_{c}"))).alias("mismatched"))
        for c in cols
    ]
    return _inline(joined, rows)


def audit_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns whose presence, position or type differs from the declared schema (nullability ignored)."""
    spark = df.sparkSession
    actual = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}
    declared = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(schema.fields)}
    findings = []
    for name, (i, t) in declared.items():
        if name not in actual:
            findings.append((name, "missing", t, None))
        elif actual[name][1] != t:
            findings.append((name, "type", t, actual[name][1]))
        elif actual[name][0] != i:
            findings.append((name, "position", str(i), str(actual[name][0])))
    for name, (_, t) in actual.items():
        if name not in declared:
            findings.append((name, "extra", None, t))
    return spark.createDataFrame(findings, "column_name string, finding string, declared string, actual string")


def audit_runs(all_status: DataFrame, run_col: str = "run_id", stamp: str = "UPDATED_DATE") -> DataFrame:
    """Per run: whether it carries a single update stamp, later than the previous run's."""
    per_run = all_status.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("rows"), F.min(stamp).alias("first_stamp"), F.max(stamp).alias("last_stamp")
    )
    w = Window.orderBy(run_col)
    prev = F.lag("last_stamp").over(w)
    return per_run.withColumns(
        {
            "single_stamp": F.col("first_stamp") == F.col("last_stamp"),
            "later_than_previous": F.coalesce(F.col("first_stamp") > prev, F.lit(True)),
        }
    )
