"""Each vehicle-sales rule on hand-made rows: one that fires, one on the boundary, one with nulls.

The rows are made up for the test; only the columns the rules read are filled.
"""

from datetime import datetime

import pytest

from dealerflow.plans.vehicle_sales import validate_sales
from dealerflow.sources.tables import SCHEMAS, VEHICLE_SALES_COLUMNS

GOOD = {
    "DLR_CODE": "D1", "DEAL_NUMBER": "100", "VIN": "ABCDEFGHJKLMNPRST", "MAKE": "AUDI", "MODEL": "A4",
    "MODEL_YEAR": "2020", "BUYER_ID": "B1", "PURCHASE_ORDER_DATE": "01/15/2024",
}


def feed_row(i, **values):
    row = {c: None for c in VEHICLE_SALES_COLUMNS}
    row.update(GOOD)
    row["DEAL_NUMBER"] = str(1000 + i)
    row.update(values)
    return tuple(row[c] for c in VEHICLE_SALES_COLUMNS) + ("f.dat", i, datetime(2024, 2, 1))


def status_of(spark, rows, history=()):
    feed = spark.createDataFrame([feed_row(i, **r) for i, r in enumerate(rows)], SCHEMAS["vehicle_sales_feed"])
    dealers = spark.createDataFrame([("D1", "Dealer One", None, None, None, None, None, None, None, None)],
                                    SCHEMAS["dealer_master"])
    hist = spark.createDataFrame(list(history), SCHEMAS["sales_history"])
    out = validate_sales(feed, dealers, hist).orderBy("src_line").collect()
    return [(r.rule_ids, r.prc) for r in out]


CASES = [
    ("RV02", {"VIN": "ABCDEFGHJKLMNPRS"}, {"VIN": "abcdefghjklmnprst "}, {"VIN": None}),
    ("RV03", {"VIN": " "}, {"VIN": "X"}, {}),
    ("RV04", {"MAKE": "Ford"}, {"MAKE": " volkswagen "}, {"MAKE": None}),
    ("RV05", {"DLR_CODE": "D9"}, {"DLR_CODE": " d1 "}, {"DLR_CODE": None}),
    ("RV07", {"MAKE": ""}, {"MAKE": "AUDI"}, {}),
    ("RV08", {"MODEL": None}, {"MODEL": "X"}, {}),
    ("RV09", {"MODEL_YEAR": "  "}, {"MODEL_YEAR": "0"}, {}),
    ("RV10", {"BUYER_ID": None}, {"BUYER_ID": "0"}, {}),
]


@pytest.mark.parametrize("rule, firing, boundary, nulls", CASES, ids=[c[0] for c in CASES])
def test_rule_fires_only_on_its_rows(spark, rule, firing, boundary, nulls):
    (fired, prc), (edge, _), _ = status_of(spark, [firing, boundary, nulls])
    assert rule in fired
    assert rule not in edge
    if rule <= "RV06":
        assert prc == "REJECTED"


def test_duplicate_rows_are_rejected_after_the_first(spark):
    out = status_of(spark, [{"DEAL_NUMBER": "7"}, {"DEAL_NUMBER": " 7 "}])
    assert "RV06" not in out[0][0] and "RV06" in out[1][0]


def test_earlier_purchase_order_than_current_history_version(spark):
    ms = 1705276800000  # 2024-01-15 at UTC midnight
    hist = [
        ("D1", "1000", GOOD["VIN"], ms + 86_400_000, None, None, None, None, None, None, "u", 0, "u", 5, None, None),
        ("D1", "1000", GOOD["VIN"], ms - 86_400_000, None, None, None, None, None, None, "u", 0, "u", 1, None, None),
        ("D1", "1001", GOOD["VIN"], ms + 86_400_000, None, None, None, None, None, None, "u", 0, "u", 5, "u", 9),
    ]
    out = status_of(spark, [{}, {}], history=hist)
    assert "RV01" in out[0][0]          # the newest stored version has a later order date
    assert "RV01" not in out[1][0]      # that deal's current version is soft-deleted
