"""Column-level table operators: renaming, typed conversion, conforming and multi-master lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.parse import DMY, parse_date_millis, parse_decimal, parse_double, parse_int, parse_signed_decimal
from dealerflow.operators.lookup import lookup
from dealerflow.operators.order import pick_per_key


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give positional or source columns their business names; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


# Conversions by kind: text in, typed value out, null when the text does not parse.
CONVERSIONS = {
    "date": lambda c, fmt: parse_date_millis(c, fmt or DMY),
    "decimal": lambda c, fmt: parse_decimal(c),
    "signed_decimal": lambda c, fmt: parse_signed_decimal(c),
    "double": lambda c, fmt: parse_double(c),
    "int": lambda c, fmt: parse_int(c),
}


def apply_conversions(df: DataFrame, spec: Mapping[str, str | tuple[str, str]]) -> DataFrame:
    """Convert text columns in one projection.

    ``spec`` maps a column to a kind (``date``, ``decimal``, ``signed_decimal``,
    ``double``, ``int``) or to ``(kind, format)``; dates default to ``d-MMM-yyyy``.
    """
    exprs = {}
    for col, how in spec.items():
        kind, fmt = (how, None) if isinstance(how, str) else how
        exprs[col] = CONVERSIONS[kind](F.col(col), fmt)
    return df.withColumns(exprs)


def set_columns(df: DataFrame, exprs: Mapping[str, Column | str | int | float | None]) -> DataFrame:
    """Add or overwrite columns with expressions or literals."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform to a declared schema in its column order: missing columns become typed nulls and
    values that do not convert become null instead of failing the job."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def denormalize(df: DataFrame, lookups: Sequence[tuple[DataFrame, str | Sequence[str], Sequence[str]]]) -> DataFrame:
    """Apply lookups in order; each adds only the listed columns of a master keyed on ``key``.

    Each master is first reduced to one row per key (the row with the smallest values, so the
    choice is deterministic); unmatched rows keep nulls and no row is ever multiplied.
    """
    out = df
    for dim, key, cols in lookups:
        keys = [key] if isinstance(key, str) else list(key)
        reduced = pick_per_key(dim.select(*keys, *cols), keys, [F.col(c) for c in cols], largest=False)
        out = lookup(out, reduced, keys)
    return out
