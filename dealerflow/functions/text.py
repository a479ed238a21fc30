"""Column expressions for cleaning dealer text.

Dealer systems send padded, mixed-case text with blanks where a value is
unknown.  Every rule and lookup works on the cleaned form: trimmed, upper case,
and null instead of an empty string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trimmed, upper-case text; blank becomes null."""
    return F.nullif(F.upper(F.trim(col_of(c))), F.lit(""))


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clean the given string columns in place with one projection."""
    return df.withColumns({c: clean(c) for c in columns})


def is_blank(c: str | Column) -> Column:
    """True for null, empty and all-space values."""
    return F.coalesce(F.length(F.trim(col_of(c))) == 0, F.lit(True))


def remove_chars(c: str | Column, pattern: str = r'[-" ]') -> Column:
    """Drop every character matching ``pattern`` (hyphens, quotes and spaces by default)."""
    return F.regexp_replace(col_of(c), pattern, "")


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def split_items(c: str | Column, sep: str) -> Column:
    """Split a packed list on a literal separator; null stays null."""
    return F.split(col_of(c), _literal_regex(sep))


def field(arr: str | Column, index: int) -> Column:
    """0-based field of a split array, null when the item is short."""
    return F.get(col_of(arr), index)


def _literal_regex(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
