"""Inventory and parts-purchase feeds: stock validation, latest stock, days of supply and purchases.

Inventory files are dealer stock snapshots; a line's position in its file
(``SR``) matters because the first line of a snapshot often carries no quantity.
Purchase summaries are validated and, for dealers set up that way, warranty
figures are replaced by the brand warranty figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.functions.parse import DAY_MS, DMY, parse_date_millis, parse_decimal, parse_double
from dealerflow.functions.text import remove_chars
from dealerflow.operators.lookup import dealer_rows, lookup, part_numbers
from dealerflow.operators.order import pick_per_key
from dealerflow.operators.rules import NOTE, SET, Rule, apply_rules
from dealerflow.plans.common import cleaned_feed
from dealerflow.plans.invoice import catalog_match, invoice_verdict_table
from dealerflow.sources.tables import Tables

# Inventory rules (the numbering skips 2).
INVENTORY_RULES = (
    Rule("RN01", "PART_NUMBER IS NULL", "PART_NUMBER is null", NOTE),
    Rule("RN03", "DLI_PART_NUMBER IS NULL AND PART_NUMBER IS NULL", "DLI_PART_NUMBER and PART_NUMBER is null"),
    Rule("RN04", "DLI_PART_NUMBER IS NOT NULL AND PART_NUMBER IS NULL",
         "DLI_PART_NUMBER is not null and PART_NUMBER is null", NOTE),
    Rule("RN05", "PART_NUMBER IS NOT NULL AND QTY IS NULL AND SR <> 1",
         "PART_NUMBER is not null but Quantity on hand is null or zero"),
    Rule("RN06", "PART_NUMBER IS NOT NULL AND QTY = 0 AND SR <> 1",
         "PART_NUMBER is not null but Quantity on hand is null or zero"),
    Rule("RN07", "SR > 1 AND PART_NUMBER IS NULL", "PART_NUMBER is null.", NOTE),
    Rule("RN08", "SR > 1 AND PART_NUMBER IS NULL AND DLI_PART_NUMBER IS NULL",
         "PART_NUMBER is null and DLI_PART_NUMBER is null"),
    Rule("RN09", "SR > 1 AND PART_NUMBER IS NULL AND DLI_PART_NUMBER IS NOT NULL",
         "PART_NUMBER is null and DLI_PART_NUMBER is not null", NOTE),
)

PURCHASE_AMOUNTS = [
    "DPR_PURCHASE_QTY", "DPR_PURCHASE_AMOUNT", "DPR_WARRANTY_QTY", "DPR_WARRANTY_AMOUNT", "DPR_AUDI_WARRANTY_QTY",
    "DPR_AUDI_WARRANTY_AMOUNT", "DPR_RETURN_QTY", "DPR_RETURN_AMOUNT",
]

_DUAL_AUDI = "DUAL_DLR_CODE IS NOT NULL AND DIVISION_BRAND = 'A'"
_AUDI_OWN = "DUAL_DLR_CODE IS NULL AND OEM_CODE = 'AU' AND DPR_MATERIAL_GRP5 = 'AU'"

# Parts-purchase rules.  RP12 and RP13 substitute the brand warranty figures.
PURCHASE_RULES = (
    Rule("RP01", "DLR_NAME IS NULL", "Dealer Name is Unknown"),
    Rule("RP02", "DLR_CODE IS NULL", "Dealer code is Unknown"),
    Rule("RP03", "DPR_PURCHASE_QTY IS NULL", "Purchase Quantity is null"),
    Rule("RP04", "DPR_WARRANTY_QTY IS NULL AND DPR_AUDI_WARRANTY_QTY IS NULL",
         "Warranty Quantity and Audi Warranty Quantity is null"),
    Rule("RP05", "DPR_RETURN_QTY IS NULL", "Return Quantity is null"),
    Rule("RP06", "DPR_PURCHASE_QTY = 0 AND DPR_WARRANTY_QTY = 0 AND DPR_AUDI_WARRANTY_QTY = 0 AND DPR_RETURN_QTY = 0",
         "Purchase Quantity,Warranty Quantity,Audi Warranty Quantity and Return Quantity is equal to 0"),
    Rule("RP07", "DLR_CODE IS NULL", "Dealer Code is null"),
    Rule("RP08", "DPR_PURCHASE_QTY = 0 AND DPR_PURCHASE_AMOUNT < 0", "DPR_PURCHASE_QTY == 0.0 and DPR_PURCHASE_AMOUNT < 0.0"),
    Rule("RP09", "DPR_PURCHASE_QTY < 0 AND DPR_PURCHASE_AMOUNT = 0", "DPR_PURCHASE_QTY < 0.0 and DPR_PURCHASE_AMOUNT == 0.0"),
    Rule("RP10", "DPR_PURCHASE_QTY > 0 AND DPR_PURCHASE_AMOUNT < 0", "DPR_PURCHASE_QTY > 0.0 and DPR_PURCHASE_AMOUNT < 0.0"),
    Rule("RP11", "DPR_PURCHASE_QTY < 0 AND DPR_PURCHASE_AMOUNT > 0", "DPR_PURCHASE_QTY < 0.0 and DPR_PURCHASE_AMOUNT > 0.0"),
    Rule("RP12", _DUAL_AUDI, "", SET, "DPR_WARRANTY_QTY", "DPR_AUDI_WARRANTY_QTY"),
    Rule("RP12", _DUAL_AUDI, "", SET, "DPR_WARRANTY_AMOUNT", "DPR_AUDI_WARRANTY_AMOUNT"),
    Rule("RP13", _AUDI_OWN, "", SET, "DPR_WARRANTY_QTY", "DPR_AUDI_WARRANTY_QTY"),
    Rule("RP13", _AUDI_OWN, "", SET, "DPR_WARRANTY_AMOUNT", "DPR_AUDI_WARRANTY_AMOUNT"),
)


# ---------------------------------------------------------------------------
# Inventory


def validate_inventory(feed: DataFrame, part_master: DataFrame) -> DataFrame:
    """Stock lines matched to the catalog, with verdict and rule ids."""
    lines = cleaned_feed(feed, "inventory_feed").withColumns(
        {
            "__cand": remove_chars(F.col("DLI_PART_NUMBER")),
            "SR": F.col("src_line"),
            "QTY": parse_double("DLI_QTY_ONHAND"),
        }
    )
    catalog = part_numbers(part_master).select(F.col("PART_NUMBER").alias("__cand"), F.col("PART_NUMBER"))
    matched = lookup(lines, catalog, "__cand").drop("__cand")
    return apply_rules(matched, INVENTORY_RULES)


def latest_stock(status: DataFrame) -> DataFrame:
    """Latest snapshot per dealer and catalog part from accepted lines; each delivered line counted once."""
    ok = status.filter((F.col("prc") == "SUCCESS") & F.col("PART_NUMBER").isNotNull()).withColumn(
        "snapshot_date", parse_date_millis("DLI_SNAPSHOT_DATE", DMY)
    ).filter(F.col("snapshot_date").isNotNull())
    lines = ok.select("DLR_CODE", "PART_NUMBER", "snapshot_date", "src_file", "src_line", "QTY").dropDuplicates(
        ["DLR_CODE", "PART_NUMBER", "snapshot_date", "src_file", "src_line"]
    )
    per_date = lines.groupBy("DLR_CODE", "PART_NUMBER", "snapshot_date").agg(
        F.sum("QTY").alias("on_hand"), F.count(F.lit(1)).alias("lines")
    )
    return pick_per_key(per_date, ["DLR_CODE", "PART_NUMBER"], [F.col("snapshot_date")], largest=True)


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    st = validate_inventory(t.inventory_feed, t.part_master)
    return st.select(
        "src_file", "src_line", "DLR_CODE", "DLI_PART_NUMBER", "PART_NUMBER", F.col("QTY").alias("DLI_QTY_ONHAND"),
        "prc", "rule_ids",
    )


def inventory_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_stock(validate_inventory(t.inventory_feed, t.part_master)).select(
        "DLR_CODE", "PART_NUMBER", "snapshot_date", "on_hand", "lines"
    )


def stock_days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock of each dealer part against its accepted invoice sales in the 90 days up to the snapshot."""
    t = Tables(spark, root)
    stock = latest_stock(validate_inventory(t.inventory_feed, t.part_master))
    sales = catalog_match(invoice_verdict_table(t).filter(F.col("prc") == "SUCCESS"), t.part_master)
    daily = (
        sales.filter(F.col("PART_NUMBER").isNotNull() & F.col("INV_CLOSE_DATE").isNotNull())
        .groupBy("DLR_CODE", "PART_NUMBER", "INV_CLOSE_DATE")
        .agg(F.sum(F.col("ITM_QTY").cast("double")).alias("__qty"))
    )
    window = (F.col("INV_CLOSE_DATE") > F.col("snapshot_date") - F.lit(90 * DAY_MS)) & (
        F.col("INV_CLOSE_DATE") <= F.col("snapshot_date")
    )
    joined = stock.select("DLR_CODE", "PART_NUMBER", "snapshot_date").join(daily, ["DLR_CODE", "PART_NUMBER"]).filter(window)
    sold = joined.groupBy("DLR_CODE", "PART_NUMBER").agg(F.sum("__qty").alias("__sold"))
    out = stock.join(sold, ["DLR_CODE", "PART_NUMBER"], "left").withColumn(
        "sold_90d", F.coalesce(F.col("__sold"), F.lit(0.0))
    )
    supply = F.when((F.col("sold_90d") > 0) & F.col("on_hand").isNotNull(), F.col("on_hand") / (F.col("sold_90d") / 90))
    return out.select("DLR_CODE", "PART_NUMBER", "snapshot_date", "on_hand", "sold_90d", supply.alias("days_of_supply"))


# ---------------------------------------------------------------------------
# Parts purchases


def validate_purchases(feed: DataFrame, dealer_master: DataFrame) -> DataFrame:
    """Purchase summaries with dealer setup, verdict, rule ids and substituted warranty figures."""
    rows = cleaned_feed(feed, "parts_purchase_feed").withColumns({c: parse_decimal(c) for c in PURCHASE_AMOUNTS})
    dealers = dealer_rows(dealer_master, cleaned=True).select(
        "DLR_CODE", "DLR_NAME", "OEM_CODE", "DUAL_DLR_CODE", "DIVISION_BRAND"
    )
    return apply_rules(lookup(rows, dealers, "DLR_CODE"), PURCHASE_RULES)


def parts_purchase_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    st = validate_purchases(t.parts_purchase_feed, t.dealer_master)
    return st.select("src_file", "src_line", "DLR_CODE", "DPR_PERIOD", "DPR_WARRANTY_QTY", "DPR_WARRANTY_AMOUNT",
                     "prc", "rule_ids")


def warranty_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ok = validate_purchases(t.parts_purchase_feed, t.dealer_master).filter(F.col("prc") == "SUCCESS")
    agg = ok.groupBy("DLR_CODE", "DPR_PERIOD").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("DPR_PURCHASE_AMOUNT"), F.lit(0)).cast("decimal(28,2)").alias("purchase_amount"),
        F.coalesce(F.sum("DPR_WARRANTY_AMOUNT"), F.lit(0)).cast("decimal(28,2)").alias("warranty_amount"),
    )
    share = F.when(F.col("purchase_amount") != 0, F.col("warranty_amount").cast("double") / F.col("purchase_amount").cast("double"))
    return agg.withColumn("warranty_share", share)
