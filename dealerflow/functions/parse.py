"""Parsing of dealer text into dates, amounts and counts.

Dates become epoch milliseconds at UTC midnight.  The conversion goes through a
``DATE`` and ``unix_date`` so the result does not depend on the session time
zone.  Bad values give null rather than failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.text import col_of

DAY_MS = 86_400_000

# Date layouts used by the feeds.
DMY = "d-MMM-yyyy"  # 27-FEB-2019; month names in any case
MDY = "M/d/yyyy"  # 9/7/2020 and 09/07/2020 alike

NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_date(c: str | Column, fmt: str) -> Column:
    """Date text to a ``DATE``; blank, malformed and impossible dates give null."""
    ts = F.try_to_timestamp(F.upper(F.trim(col_of(c))), F.lit(fmt))
    return F.to_date(ts)


def date_to_millis(d: Column) -> Column:
    return F.unix_date(d).cast("long") * F.lit(DAY_MS)


def parse_date_millis(c: str | Column, fmt: str = DMY) -> Column:
    """Date text to epoch milliseconds at UTC midnight."""
    return date_to_millis(parse_date(c, fmt))


def millis_to_date(ms: str | Column) -> Column:
    """Epoch milliseconds to the UTC calendar date."""
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(DAY_MS)).cast("int"))


def timestamp_to_utc_date(ts: str | Column) -> Column:
    return millis_to_date(F.unix_millis(col_of(ts)))


def year_month(d: Column) -> Column:
    """``yyyyMM`` text of a date."""
    return F.when(d.isNotNull(), F.format_string("%04d%02d", F.year(d), F.month(d)))


def _number(text: Column, to: T.DataType) -> Column:
    """Plain decimal text only; exponents, ``NaN`` and the like give null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(to))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text to a decimal; anything else gives null."""
    return _number(F.trim(col_of(c)), T.DecimalType(precision, scale))


def parse_signed_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Like :func:`parse_decimal`, also reading a trailing minus (``123.45-``) as negative."""
    t = F.trim(col_of(c))
    fixed = F.when(t.endswith("-"), F.concat(F.lit("-"), F.regexp_replace(t, "-$", ""))).otherwise(t)
    return _number(fixed, T.DecimalType(precision, scale))


def parse_double(c: str | Column) -> Column:
    return _number(F.trim(col_of(c)), T.DoubleType())


def lenient_double(c: str | Column) -> Column:
    """Empty or null means 0; plain decimal text parses; other text gives null."""
    t = F.trim(col_of(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit(0.0))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))
        .otherwise(F.lit(None).cast("double"))
    )


def lenient_int(c: str | Column) -> Column:
    """Empty or null means 0; decimal text truncates toward zero; other text gives null."""
    t = F.trim(col_of(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit(0))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DecimalType(38, 10)).try_cast(T.IntegerType()))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_int(c: str | Column) -> Column:
    """Integer text to an int; anything else, fractions included, gives null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast(T.IntegerType()))
