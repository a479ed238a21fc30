"""Postconditions of the full invoice rule catalog on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from dealerflow.operators.rules import REJECT
from dealerflow.plans import invoice

from .conftest import data

TRANS_CODES = {
    "REPAIRORDER": "RO", "POINTOFSALE": "PS", "BACKORDER": "BO", "CREDIT": "CR", "RETURN": "RT",
    "REPAIRINTERNAL": "RI", "INTERNALPARTS": "IP",
}


@pytest.fixture(scope="module")
def status(spark):
    return invoice.invoice_status(spark, data("sf0.01")).cache()


def test_one_row_per_feed_row(spark, status):
    assert status.count() == spark.read.parquet(data("sf0.01") + "/invoice_feed.parquet").count()


def test_cut_columns_fit_their_limits(status):
    too_long = (
        (F.length("BILL_POSTAL_CODE") > 60) | (F.length("SHIP_FULL_NAME") > 256)
        | (F.length("SHIP_CITY") > 60) | (F.length("SHIP_POSTAL_CODE") > 60)
    )
    assert status.filter(too_long).count() == 0


def test_return_wholesale_flag_is_repaired(status):
    assert status.filter(F.col("INV_RET_WHOLE_FLAG").isNotNull() & ~F.col("INV_RET_WHOLE_FLAG").isin("R", "W")).count() == 0
    assert status.filter(F.array_contains("rule_ids", "RI08") & (F.col("INV_RET_WHOLE_FLAG") != "R")).count() == 0


def test_transaction_codes_follow_transaction_types(status):
    for trans_type, code in TRANS_CODES.items():
        assert status.filter((F.col("TRANS_TYPE") == trans_type) & ~F.col("TRANS_CODE").eqNullSafe(F.lit(code))).count() == 0
    assert status.filter(~F.col("TRANS_TYPE").isin(*TRANS_CODES) & F.col("TRANS_CODE").isNotNull()).count() == 0


def test_verdict_follows_rejecting_rules(status):
    rejecting = [r.rule_id for r in invoice.STATUS_RULES if r.action == REJECT]
    has_reject = F.arrays_overlap("rule_ids", F.array(*[F.lit(i) for i in rejecting]))
    assert status.filter(has_reject != (F.col("prc") == "REJECTED")).count() == 0


def test_each_fired_rule_leaves_its_message(status):
    for r in invoice.STATUS_RULES:
        missing = status.filter(F.array_contains("rule_ids", r.rule_id) & ~F.col("inference").contains(r.message))
        assert missing.count() == 0, r.rule_id


def test_recent_sales_are_active_customers(status):
    active = status.filter(F.col("CLS_CODE") == "A")
    assert active.filter(F.col("INV_CLOSE_DATE") > F.lit(1735776000000)).count() == 0
    assert active.filter(F.col("INV_CLOSE_DATE") <= F.lit(1735776000000 - 7776000000)).count() == 0
