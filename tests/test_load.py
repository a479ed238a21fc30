"""The daily load job on the smallest tables: run folders, accepted-row targets and revalidation."""

import os
import tempfile

from pyspark.sql import functions as F

from dealerflow.plans.invoice import LINE_KEY
from dealerflow.plans.load import LoadRun, revalidate_sales_status, run_daily_load
from dealerflow.plans.vehicle_sales import add_deal_columns

from .conftest import data


def test_status_targets_and_revalidation(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = data("sf0.001")
    result = {r.output: r.rows for r in run_daily_load(spark, root, out, "20250102").collect()}
    run = LoadRun(spark, out, "20250102")
    for name in ["inventory_status", "parts_purchase_status"]:
        status = run.read("status", name)
        assert status.count() == result[name]
    inventory = run.read("targets", "inventory")
    assert inventory.count() == run.read("status", "inventory_status").filter(F.col("prc") == "SUCCESS").count()

    stored = run.read("status", "vehicle_sales_status")
    before = sorted(map(tuple, stored.select("src_file", "src_line", "prc").collect()))
    new = revalidate_sales_status(spark, out, "20250102", "20250102-fix")
    assert new.filter(F.array_contains("rule_ids", "RV01")).count() == 0
    assert new.count() == stored.count()
    after = sorted(map(tuple, run.read("status", "vehicle_sales_status").select("src_file", "src_line", "prc").collect()))
    assert before == after


def test_second_day_builds_on_the_first(spark):
    """The same files sent again are duplicates of what the first run merged, and quantities are kept."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["vehicle_sales_feed", "invoice_feed", "repair_order_feed", "dealer_master", "part_master", "part_category"]:
        os.symlink(f"{data('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")  # no earlier targets
    only = {"vehicle_sales_status", "invoice_verdicts", "service_ro_verdicts", "sales_transactions",
            "invoice_fact_upsert", "sales_transactions_upsert"}
    for day in ("20250102", "20250103"):
        run_daily_load(spark, root, out, day, only=only)
    first, second = LoadRun(spark, out, "20250102"), LoadRun(spark, out, "20250103")
    accepted = first.read("status", "invoice_verdicts").filter("prc = 'SUCCESS'")
    again = second.read("status", "invoice_verdicts").join(accepted.select("src_file", "src_line"), ["src_file", "src_line"])
    # Lines with an incomplete key can't be recognised; they replace themselves in the merge.
    complete = " and ".join(f"{k} is not null" for k in LINE_KEY)
    assert again.filter(complete).count() > 0 and again.filter(f"prc = 'SUCCESS' and {complete}").collect() == []
    merged = second.read("targets", "invoice_fact_upsert")
    assert merged.agg(F.sum("ITM_QTY")).first()[0] == accepted.agg(F.sum("ITM_QTY").cast("double")).first()[0]
    sales = second.read("targets", "sales_transactions_upsert")
    assert sales.filter("PURCHASE_ORDER_DATE is not null").count() > 0 and sales.filter("MAKE is not null").count() > 0


def test_deals_without_a_number_keep_their_columns(spark):
    rows = spark.createDataFrame([("D1", None, "V1", "E1")], "DLR_CODE string, DEAL_NUMBER string, VIN string, EMP_ID string")
    deals = spark.createDataFrame([("D1", None, "V1", 5), ("D1", "7", "V1", 6)], "DLR_CODE string, DEAL_NUMBER string, VIN string, PURCHASE_ORDER_DATE long")
    assert [tuple(r) for r in add_deal_columns(rows, deals).collect()] == [("D1", None, "V1", "E1", 5)]
