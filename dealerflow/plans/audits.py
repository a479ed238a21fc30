"""Reconciliation, audits and data-quality reports over feeds, status tables and targets.

Each check returns a findings ``DataFrame`` instead of asserting, so it can run
after every load.  Per-column checks compute all columns in one scan and
unpivot the result with ``inline``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut, new_folder
from dealerflow.functions.parse import DAY_MS, DMY, MDY, millis_to_date, parse_date, parse_date_millis, timestamp_to_utc_date, year_month
from dealerflow.functions.text import clean
from dealerflow.operators.checks import audit_rules
from dealerflow.operators.order import pick_per_key
from dealerflow.operators.rules import apply_rules
from dealerflow.plans import invoice as inv
from dealerflow.plans import service as svc
from dealerflow.plans import stock
from dealerflow.plans import vehicle_sales as vs
from dealerflow.sources.tables import INVOICE_COLUMNS, Tables

FEED_DEALER_COLUMNS = {
    "vehicle_sales": ("vehicle_sales_feed", "DLR_CODE"),
    "invoice": ("invoice_feed", "DLR_CODE"),
    "service": ("repair_order_feed", "DEALER_CODE"),
    "inventory": ("inventory_feed", "DLR_CODE"),
    "purchases": ("parts_purchase_feed", "DLR_CODE"),
}


def per_column(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Aggregate one struct per reported column in a single pass, then unpivot to rows."""
    return df.agg(F.array(*rows).alias("__a")).select(F.inline("__a"))


# ---------------------------------------------------------------------------
# Reconciliation


def status_tables(t: Tables) -> dict[str, DataFrame]:
    return {
        "vehicle_sales": vs.sales_status(t),
        "invoice": inv.invoice_verdict_table(t),
        "service": svc.verdict_table(t),
        "inventory": stock.validate_inventory(t.inventory_feed, t.part_master),
        "purchases": stock.validate_purchases(t.parts_purchase_feed, t.dealer_master),
    }


def reconcile_source_status(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: source rows, status rows and verdict counts, and whether they balance."""
    t = Tables(spark, root)
    parts = []
    for feed, status in status_tables(t).items():
        src = getattr(t, FEED_DEALER_COLUMNS[feed][0]).agg(F.count(F.lit(1)).alias("source_rows"))
        st = status.agg(
            F.count(F.lit(1)).alias("status_rows"),
            F.count_if(F.col("prc") == "SUCCESS").alias("success"),
            F.count_if(F.col("prc") == "REJECTED").alias("rejected"),
            F.count_if(~F.coalesce(F.col("prc").isin("SUCCESS", "REJECTED"), F.lit(False))).alias("other"),
        )
        parts.append(src.crossJoin(st).withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    balanced = (F.col("source_rows") == F.col("status_rows")) & (
        F.col("status_rows") == F.col("success") + F.col("rejected")
    )
    return out.select("feed", "source_rows", "status_rows", "success", "rejected", "other", balanced.alias("balanced"))


def key_reconciliation(name: str, accepted: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null keys of accepted rows against those of a fanned-out target."""
    def keyset(df, tag):
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        return df.select(*keys).filter(cond).distinct().withColumn(tag, F.lit(1))

    both = keyset(accepted, "__a").join(keyset(target, "__t"), list(keys), "full")
    return both.agg(
        F.count_if(F.col("__a") == 1).alias("accepted_keys"),
        F.count_if(F.col("__t") == 1).alias("target_keys"),
        F.count_if(F.col("__t").isNull()).alias("missing_keys"),
        F.count_if(F.col("__a").isNull()).alias("extra_keys"),
    ).select(F.lit(name).alias("target"), "*")


def reconcile_target_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ro_ok = svc.verdict_table(t).filter(F.col("prc") == "SUCCESS")
    flagged = svc.with_ro_flags(ro_ok)
    sales = vs.sales_status(t)
    parts = [
        key_reconciliation("ro_parts", ro_ok, svc.build_ro_parts(flagged, t.part_master, t.part_category), svc.RO_KEY),
        key_reconciliation("ro_technicians", ro_ok, svc.build_ro_technicians(flagged), svc.RO_KEY),
        key_reconciliation("sales_transactions", sales.filter(F.col("prc") == "SUCCESS"),
                           vs.build_sales_transactions(sales), vs.DEAL_KEY),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def target_diff(spark: SparkSession, root: str) -> DataFrame:
    """Deal keys only in the new sales transactions, or only among current earlier target rows."""
    t = Tables(spark, root)
    new = vs.build_sales_transactions(vs.sales_status(t)).select(*vs.DEAL_KEY).withColumn("__new", F.lit(1))
    h = t.sales_history.select(*vs.DEAL_KEY, "UPDATED_DATE", "DELETED_DATE")
    cur = pick_per_key(h, vs.DEAL_KEY, [F.col("UPDATED_DATE")], largest=True).filter(F.col("DELETED_DATE").isNull())
    old = cur.select(*vs.DEAL_KEY).withColumn("__old", F.lit(1))
    sides = new.unionByName(old, allowMissingColumns=True).groupBy(*vs.DEAL_KEY).agg(
        F.max("__new").alias("__n"), F.max("__old").alias("__o")
    )
    one_side = sides.filter(F.col("__n").isNull() | F.col("__o").isNull())
    return one_side.select(
        F.when(F.col("__n") == 1, F.lit("new_only")).otherwise(F.lit("old_only")).alias("side"), *vs.DEAL_KEY
    )


def rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per sales rule: rows meeting the predicate against rows carrying its id."""
    status = vs.sales_status(Tables(spark, root))
    return audit_rules(status, vs.SALES_RULES).drop("rejects")


def status_revalidation(spark: SparkSession, root: str) -> DataFrame:
    """Sales status rows flagged RV01, re-checked after clearing the previous purchase order date."""
    status = vs.sales_status(Tables(spark, root))
    flagged = status.filter(F.array_contains("rule_ids", "RV01"))
    patched = flagged.drop("prc", "rule_ids", "inference").withColumn(
        "PREV_PURCHASE_ORDER_DATE", F.lit(None).cast("long")
    )
    rechecked = apply_rules(patched, vs.SALES_RULES, prc="new_prc", rule_ids="new_rule_ids", inference=None)
    return rechecked.select("src_file", "src_line", *vs.DEAL_KEY, "new_rule_ids", "new_prc")


def status_csv_rows(status: DataFrame) -> DataFrame:
    """Sales status rows as flat text-friendly columns: rule ids joined with ','."""
    return status.select(
        *[c for c in vs.STATUS_COLUMNS if c not in ("DLR_NAME", "rule_ids")],
        F.array_join("rule_ids", ",").alias("rule_ids"),
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as comma-separated text without a header in place of what ``path`` held, and return the rows written."""
    rows = cut(rows)
    rows.write.mode("overwrite").option("header", "false").csv(path)
    return rows


def status_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The sales status rows, exported as text to a new folder."""
    return export_csv(status_csv_rows(vs.sales_status(Tables(spark, root))), new_folder(spark, "status-export"))


# ---------------------------------------------------------------------------
# Master data coverage


def feed_dealer_codes(t: Tables) -> DataFrame:
    """(feed, dealer_code) of every feed row, codes cleaned; null codes kept."""
    parts = [
        getattr(t, table).select(F.lit(feed).alias("feed"), clean(col).alias("dealer_code"))
        for feed, (table, col) in FEED_DEALER_COLUMNS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_codes(dealer_master: DataFrame) -> DataFrame:
    return dealer_master.select(clean("DLR_CODE").alias("dealer_code"), clean("DLR_NAME").alias("__name")).groupBy(
        "dealer_code"
    ).agg(F.count(F.lit(1)).alias("master_rows"), F.count_distinct("__name").alias("distinct_names"))


def dealer_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    used = feed_dealer_codes(t).filter(F.col("dealer_code").isNotNull()).groupBy("dealer_code").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    out = used.join(master_codes(t.dealer_master), "dealer_code", "left").fillna(0, ["master_rows", "distinct_names"])
    verdict = (
        F.when(F.col("master_rows") == 0, F.lit("missing"))
        .when(F.col("distinct_names") > 1, F.lit("conflict"))
        .when(F.col("distinct_names") == 0, F.lit("no_name"))
        .otherwise(F.lit("ok"))
    )
    return out.select("dealer_code", "feed_rows", "master_rows", "distinct_names", verdict.alias("verdict"))


def orphan_dealer_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    used = feed_dealer_codes(t).filter(F.col("dealer_code").isNotNull()).groupBy("feed", "dealer_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = master_codes(t.dealer_master).select("dealer_code")
    return used.join(known, "dealer_code", "left_anti").select("feed", "dealer_code", "rows")


def part_category_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    from dealerflow.operators.lookup import lookup

    cats = t.part_category.select(
        F.col("PCAT_CODE").alias("__code"), "PCAT_DESC", "PCAT_MINOR_TACT_SEGMENT", "PCAT_MAJOR_TACT_SEGMENT",
        "PCAT_PRODUCT_GROUP",
    )
    parts = t.part_master.select("PART_NUMBER", "PART_DESCRIPTION", "PCAT_CODE", clean("PCAT_CODE").alias("__code"))
    return lookup(parts, cats, "__code").drop("__code")


# ---------------------------------------------------------------------------
# Feed profiles


def _every_column(per_value: DataFrame, columns: list[str]) -> DataFrame:
    """Counts ``n`` per column and value, with a count of 0 for each column, so that those of an empty feed are there, too."""
    names = F.explode(F.array(*map(F.lit, columns)))
    none = per_value.sparkSession.range(1).select(names.alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return per_value.unionByName(none)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice feed column: rows, nulls, blanks, distinct values and value lengths.

    The feed is unpivoted to (column, value) and counted per value first, so
    repeated values collapse map-side before the per-column totals.
    """
    feed = Tables(spark, root).invoice_feed
    cols = [*INVOICE_COLUMNS, "src_file"]
    pairs = feed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.*")
    per_value = _every_column(pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), cols)
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.length(F.trim("value")) == 0, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^-?[0-9]+$"


def schema_contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per typed invoice column: values that are blank, that do not parse, and that do."""
    feed = Tables(spark, root).invoice_feed
    checks = {c: parse_date(c, DMY).isNotNull() for c in inv.DATE_COLUMNS}
    checks["ITM_LINE_NUM"] = F.trim("ITM_LINE_NUM").rlike(INTEGER_TEXT)
    checks.update({c: F.trim(c).rlike(DECIMAL_TEXT) for c in inv.AMOUNT_COLUMNS})
    rows = []
    for c, ok in checks.items():
        blank = F.col(c).isNull() | (F.length(F.trim(c)) == 0)
        nulls = F.count_if(blank)
        bad = F.count_if(~blank & ~F.coalesce(ok, F.lit(False)))
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), nulls.alias("nulls"), bad.alias("bad"),
            (F.count(F.lit(1)) - nulls - bad).alias("good"),
        ))
    return per_column(feed, rows)


def text_audit(spark: SparkSession, root: str) -> DataFrame:
    feed = Tables(spark, root).invoice_feed
    rows = []
    for c in ["ITM_PART_NUMBER", "ITM_PART_DESC", "BILL_FULL_NAME", "BILL_EMAIL", "TRANS_TYPE"]:
        v = F.col(c)
        t = F.trim(v)
        u = F.upper(t)
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("values"),
            F.count_if(v != F.upper(v)).alias("lower_case"),
            F.count_if(v != t).alias("padded"),
            F.count_if(t.rlike(r'[-" ]')).alias("forbidden"),
            F.count_if(u.startswith("DT") | u.startswith("PK") | u.endswith("DSP")).alias("affixed"),
        ))
    return per_column(feed, rows)


FLAG_DOMAINS = {
    "INV_RET_WHOLE_FLAG": ["R", "W"],
    "BILL_BUS_PERSON_FLAG": ["0", "1"],
    "ITM_OEM_SALE_FLAG": ["Y", "N"],
    "TRANS_TYPE": ["REPAIRORDER", "POINTOFSALE", "BACKORDER", "CREDIT", "RETURN", "REPAIRINTERNAL", "INTERNALPARTS"],
}


def flag_domain_audit(spark: SparkSession, root: str) -> DataFrame:
    feed = Tables(spark, root).invoice_feed
    cols = list(FLAG_DOMAINS)
    pairs = feed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), clean(c).alias("value")) for c in cols])).alias("p")
    ).select("p.*")
    allowed = F.lit(False)
    for c, vals in FLAG_DOMAINS.items():
        allowed = allowed | ((F.col("column_name") == c) & F.col("value").isin(vals))
    per_value = _every_column(pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), cols).withColumn(
        "__out", F.col("value").isNotNull() & ~allowed
    )
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("__out"), F.col("n"))), F.lit(0)).alias("outside"),
        F.count_if(F.col("__out")).alias("distinct_outside"),
    )


def derived_column_audit(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).invoice_history
    d = millis_to_date(F.col("INV_CLOSE_DATE"))
    expected = {"YEAR": F.year(d), "YEARMONTH": year_month(d), "YEARQTR": F.quarter(d)}
    rows = []
    for c, e in expected.items():
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col(c).eqNullSafe(e)).alias("mismatched"),
            F.count_if(F.col(c).isNull() & F.col("INV_CLOSE_DATE").isNotNull()).alias("null_stored"),
        ))
    return per_column(h, rows)


def history_stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = []
    for name in ["sales_history", "invoice_history", "ro_history"]:
        h = getattr(t, name)
        stats = h.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("UPDATED_DATE") < F.col("CREATED_DATE")).alias("updated_before_created"),
            F.count_if(F.col("DELETED_DATE") < F.col("UPDATED_DATE")).alias("deleted_before_updated"),
            F.count_if(F.col("DELETED_BY").isNull() != F.col("DELETED_DATE").isNull()).alias("half_deleted"),
            F.count_if(F.col("DELETED_DATE").isNotNull()).alias("deleted"),
        )
        distinct = h.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
        parts.append(
            stats.crossJoin(distinct).select(
                F.lit(name).alias("table_name"), "rows", "updated_before_created", "deleted_before_updated",
                "half_deleted", "deleted", (F.col("rows") - F.col("__distinct")).alias("exact_repeats"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# Dealer feedback


def dealer_status_rows(t: Tables) -> DataFrame:
    """(feed, dealer_code, prc, rule_ids, IsDuplicate) of the sales, invoice and service status tables."""
    sales = vs.sales_status(t).select(
        F.lit("vehicle_sales").alias("feed"), F.col("DLR_CODE").alias("dealer_code"), "prc", "rule_ids", "IsDuplicate"
    )
    invoices = inv.invoice_verdict_table(t).select(
        F.lit("invoice").alias("feed"), F.col("DLR_CODE").alias("dealer_code"), "prc", "rule_ids", "IsDuplicate"
    )
    service = svc.verdict_table(t).select(
        F.lit("service").alias("feed"), F.col("DEALER_CODE").alias("dealer_code"), "prc", "rule_ids",
        F.lit(None).cast("string").alias("IsDuplicate"),
    )
    return sales.unionByName(invoices).unionByName(service)


def rejection_reasons_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    rows = dealer_status_rows(Tables(spark, root))
    flagged = rows.select("feed", "dealer_code", "prc", F.explode("rule_ids").alias("rule_id"))
    return flagged.groupBy("feed", "dealer_code", "rule_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prc") == "REJECTED").alias("rejected")
    )


def rule_hits_by_delivery_month(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, rule and delivery month (UTC ``yyyyMM`` of the delivery time): rows the rule flagged and
    how many of them were rejected, to follow rule trends across deliveries."""
    t = Tables(spark, root)
    parts = []
    for feed, status in (("vehicle_sales", vs.sales_status(t)), ("invoice", inv.invoice_verdict_table(t)),
                         ("service", svc.verdict_table(t))):
        parts.append(status.select(
            F.lit(feed).alias("feed"), year_month(timestamp_to_utc_date("file_ts")).alias("delivery_month"),
            "prc", F.explode("rule_ids").alias("rule_id"),
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("feed", "rule_id", "delivery_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prc") == "REJECTED").alias("rejected")
    )


def dealer_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    rows = dealer_status_rows(Tables(spark, root))
    agg = rows.groupBy("feed", "dealer_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prc") == "REJECTED").alias("rejected"),
        F.count_if(F.col("IsDuplicate") == "Y").alias("duplicate_rows"),
    )
    return agg.withColumn("reject_share", F.col("rejected").cast("double") / F.col("rows").cast("double"))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered long after their business date, per feed and dealer."""
    t = Tables(spark, root)

    def lag_rows(df, feed, date_col, dealer_col):
        d = parse_date(date_col, DMY)
        return df.select(
            F.lit(feed).alias("feed"), clean(dealer_col).alias("dealer_code"),
            F.datediff(timestamp_to_utc_date("file_ts"), d).alias("lag_days"),
        )

    rows = lag_rows(t.invoice_feed, "invoice", "INV_CLOSE_DATE", "DLR_CODE").unionByName(
        lag_rows(t.repair_order_feed, "service", "RO_CLOSE_DATE", "DEALER_CODE")
    )
    return rows.groupBy("feed", "dealer_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag_days").alias("dated_rows"),
        F.count_if(F.col("lag_days") > 30).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


# ---------------------------------------------------------------------------
# Cross-feed


def sold_vin_first_service(spark: SparkSession, root: str) -> DataFrame:
    """For each sold VIN, its first accepted repair order on or after delivery."""
    t = Tables(spark, root)
    sales = vs.sales_status(t).filter(F.col("prc") == "SUCCESS").select(
        "VIN", "DLR_CODE", parse_date_millis("DELIVERY_DATE", MDY).alias("delivery_date")
    ).filter(F.col("delivery_date").isNotNull() & F.col("VIN").isNotNull())
    sold = pick_per_key(sales, ["VIN"], [F.col("delivery_date"), F.col("DLR_CODE")], largest=False)
    orders = svc.verdict_table(t).filter((F.col("prc") == "SUCCESS") & F.col("VEH_VIN").isNotNull()).select(
        F.col("VEH_VIN").alias("VIN"), "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE"
    )
    after = orders.join(sold.select("VIN", "delivery_date"), "VIN").filter(
        F.col("RO_CLOSE_DATE") >= F.col("delivery_date")
    )
    first = pick_per_key(
        after.select("VIN", "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE"), ["VIN"],
        [F.col("RO_CLOSE_DATE"), F.col("DEALER_CODE"), F.col("RO_NUMBER")], largest=False,
    )
    out = sold.join(first, "VIN", "left")
    days = F.floor((F.col("RO_CLOSE_DATE") - F.col("delivery_date")) / F.lit(DAY_MS)).cast("int")
    return out.select(
        "VIN", "DLR_CODE", "delivery_date", "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE",
        days.alias("days_to_service"),
        F.when(F.col("RO_NUMBER").isNotNull() | F.col("RO_CLOSE_DATE").isNotNull(),
               F.col("DEALER_CODE") == F.col("DLR_CODE")).alias("same_dealer"),
    )
