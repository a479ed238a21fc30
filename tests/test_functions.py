"""Cleaning and parsing expressions on small hand-made values."""

from decimal import Decimal

from pyspark.sql import functions as F

from dealerflow.functions.parse import (
    DMY, MDY, lenient_double, lenient_int, parse_date_millis, parse_decimal, parse_signed_decimal,
)
from dealerflow.functions.text import clean, remove_chars


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_trims_upper_cases_and_nulls_blanks(spark):
    out = one_col(spark, [" ab ", "", "   ", None, "Cd"]).select(clean("v").alias("c")).collect()
    assert [r.c for r in out] == ["AB", None, None, None, "CD"]


def test_day_month_year_dates_in_any_case(spark):
    vals = ["27-FEB-2019", "27-feb-2019", " 05-Oct-2020 ", "31-FEB-2023", "15-XYZ-2020", "", None]
    out = one_col(spark, vals).select(parse_date_millis("v", DMY).alias("d")).collect()
    assert [r.d for r in out] == [1551225600000, 1551225600000, 1601856000000, None, None, None, None]


def test_month_day_year_dates_with_one_or_two_digits(spark):
    out = one_col(spark, ["9/7/2020", "09/07/2020", "02/30/2022", "13/01/2020"]).select(
        parse_date_millis("v", MDY).alias("d")
    ).collect()
    assert [r.d for r in out] == [1599436800000, 1599436800000, None, None]


def test_dates_do_not_depend_on_session_time_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = one_col(spark, ["27-FEB-2019"]).select(parse_date_millis("v", DMY).alias("d")).collect()
        assert out[0].d == 1551225600000
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_decimals_and_trailing_minus(spark):
    df = one_col(spark, ["12.50", "12.50-", " 3 ", "abc", "", None])
    out = df.select(parse_decimal("v").alias("a"), parse_signed_decimal("v").alias("b")).collect()
    assert [r.a for r in out] == [Decimal("12.50"), None, Decimal("3.00"), None, None, None]
    assert [r.b for r in out] == [Decimal("12.50"), Decimal("-12.50"), Decimal("3.00"), None, None, None]


def test_lenient_numbers(spark):
    df = one_col(spark, ["", None, "22.43", "-4", "asdfa", " 10 "])
    out = df.select(lenient_double("v").alias("d"), lenient_int("v").alias("i")).collect()
    assert [r.d for r in out] == [0.0, 0.0, 22.43, -4.0, None, 10.0]
    assert [r.i for r in out] == [0, 0, 22, -4, None, 10]


def test_part_number_cleanup(spark):
    out = one_col(spark, ['"AB-12 3"']).select(remove_chars(F.col("v")).alias("p")).collect()
    assert out[0].p == "AB123"
