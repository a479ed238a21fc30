"""Stored verdicts after corrections of the dealer master, on rows made up for this test."""

import tempfile

from dealerflow.plans.recheck import store_recheck
from dealerflow.sources.files import read_status, write_status
from dealerflow.sources.tables import DEALER_MASTER_SCHEMA, STORED_STATUS_SCHEMA


def test_only_rows_of_corrected_dealers_change(spark):
    row = lambda feed, line, code, prc, ids: ("R1", feed, "f", line, code, *[None] * 5, prc, ids, "u", 1)
    status = spark.createDataFrame([
        row("vehicle_sales", 1, " d1 ", "REJECTED", ["RV05", "RV08", None]),  # now known
        row("vehicle_sales", 1, " d1 ", "REJECTED", ["RV05", "RV08", None]),
        row("invoice", 2, "D1", "REJECTED", ["RI07", "RI01"]),  # known, but another reason stays
        row("service", 3, "D2", "SUCCESS", None),  # its name was blanked
        row("parts_purchase", 4, None, "SUCCESS", []),  # no dealer at all
        row("inventory", 5, None, "SUCCESS", []),
        row("invoice", 6, "D1", "SUCCESS", ["RI30"]),
        row("service", 7, "D9", "REJECTED", ["RS01"]),
    ], STORED_STATUS_SCHEMA)
    master = spark.createDataFrame([(c, n, *[None] * 8) for c, n in (("D1", None), ("d1", "One"), ("D2", " "), (None, "None"))], DEALER_MASTER_SCHEMA)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_status(status.drop("run_id"), out, "R1")
    rows = store_recheck(read_status(spark, out, "R1"), master, out, "R2").collect()
    assert sorted((r.src_line, r.corrected_run_id, r.old_prc, r.prc, r.rule_ids) for r in rows) == [
        (1, "R1", "REJECTED", "SUCCESS", ["RV08"]), (1, "R1", "REJECTED", "SUCCESS", ["RV08"]),
        (2, "R1", "REJECTED", "REJECTED", ["RI01"]), (3, "R1", "SUCCESS", "REJECTED", ["RS01"]),
        (4, "R1", "SUCCESS", "REJECTED", ["RP01"]),
    ]
    assert read_status(spark, out, "R1").count() == 8
