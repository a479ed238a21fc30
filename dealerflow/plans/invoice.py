"""Parts-invoice feed: verdicts, the full rule status, part matching and the invoice targets.

One feed row is one invoice line; the line key is ``DLR_CODE, INV_NUMBER,
INV_CLOSE_DATE, ITM_PART_NUMBER, TRANS_TYPE, ITM_LINE_NUM``.  Earlier loads are
read back from the stored invoice target ("comparable invoices") so that a line
sent again, or sent with an older close date, is caught.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.parse import (
    DMY,
    millis_to_date,
    parse_date_millis,
    parse_decimal,
    parse_int,
    year_month,
)
from dealerflow.functions.text import clean, remove_chars
from dealerflow.operators.lookup import dealer_names, dealer_rows, lookup, match_earlier, part_numbers
from dealerflow.operators.order import content_key, first_k_per_group, latest_per_key, mark_copies, mark_repeats, pick_per_key
from dealerflow.operators.rules import CUT, SET, Rule, apply_rules
from dealerflow.plans.common import RUN_TIME_MS, RUN_USER, cleaned_feed
from dealerflow.sources.tables import ARRIVAL_ORDER, INVOICE_COLUMNS, Tables

LINE_KEY = ["DLR_CODE", "INV_NUMBER", "INV_CLOSE_DATE", "ITM_PART_NUMBER", "TRANS_TYPE", "ITM_LINE_NUM"]
MATCH_KEY = ["DLR_CODE", "INV_NUMBER", "ITM_PART_NUMBER", "TRANS_TYPE", "ITM_LINE_NUM"]

DATE_COLUMNS = ["INV_OPEN_DATE", "INV_CLOSE_DATE"]
AMOUNT_COLUMNS = [
    "INV_TOTAL_COST", "INV_TOTAL_PRICE", "INV_TOTAL_TAX", "INV_TOTAL_MISC", "ITM_QTY", "ITM_CORE_QTY",
    "ITM_UNIT_COST", "ITM_UNIT_PRICE", "ITM_UNIT_CORE_COST", "ITM_UNIT_CORE_PRICE", "ITM_NET_COST",
    "ITM_NET_PRICE",
]

NINETY_DAYS_MS = 7_776_000_000

# Rejection rules that decide an invoice line's verdict.
VERDICT_RULES = (
    Rule("RI01", "INV_CLOSE_DATE IS NULL", "Invoice Close Date is null."),
    Rule("RI02", "INV_TOTAL_COST IS NULL AND INV_TOTAL_PRICE IS NULL AND INV_OPEN_DATE IS NULL AND "
                 "INV_CLOSE_DATE IS NULL AND TRANS_TYPE IS NULL AND INV_RET_WHOLE_FLAG IS NULL",
         "INV_TOTAL_COST, INV_TOTAL_PRICE, INV_OPEN_DATE, INV_CLOSE_DATE, TRANS_TYPE and INV_RET_WHOLE_FLAG is blank."),
    Rule("RI03", "length(INV_PAYMENT_CODE) > 256", "Length of Invoice Payment Code is greater than 256 characters."),
    Rule("RI04", "INV_CLOSE_DATE > SYSDATE", "Invoice close date is greater than the current date."),
    Rule("RI05", "INV_CLOSE_DATE < CI_INV_CLOSE_DATE",
         "Invoice Close Date is less than matching invoice in Comparable invoices."),
    Rule("RI06", "INV_CLOSE_DATE = CI_INV_CLOSE_DATE", "Duplicate Invoice."),
    Rule("RI07", "DLR_NAME IS NULL", "DLR_CODE  is not present in dealer master file"),
    Rule("RI09", "length(BILL_NUMBER) > 32", "Length of Bill Number greater than 32 characters."),
    Rule("RI14", "length(ITM_PART_NUMBER) > 40", "Length of Item Part Number is greater than 40 characters."),
    Rule("RI15", "length(ITM_PART_NUMBER_DMS) > 60", "Length of Item Part Number DMS is greater than 60 characters."),
    Rule("RI16", "ITM_QTY < -10000", "Item Quantity is less than -10000."),
    Rule("RI17", "ITM_QTY > 10000", "Item Quantity is greater than 10000."),
    Rule("RI18", "ITM_QTY * ITM_UNIT_COST > 100000", "Item Quantity * Item Unit Cost is greater than 100000."),
    Rule("RI19", "ITM_UNIT_COST > 20000", "Item Unit Cost is greater than 20000."),
    Rule("RI20", "ITM_UNIT_PRICE > 20000", "Item Unit Price is greater than 20000."),
    Rule("RI21", "length(ITM_EMP_ID) > 30", "Length of Item EMP ID is greater than 30 characters."),
    Rule("RI37", "length(BILL_NUMBER) > 32", "BILL_NUMBER is greater than 32 characters."),
    Rule("RI43", "IsDuplicate = 'Y'", "Exactly same invoice."),
)

_NO_RO = "INV_REPAIR_ORDER_NUM IS NULL"


def _core(rule: str, pred: str, message: str) -> Rule:
    return Rule(rule, pred, message, SET, "ITM_CORE_FLAG", "'Y'")


# The whole invoice catalog: rejections plus the rules that cut, set or derive columns.
# RI08 runs in a first pass, so that later rules see the repaired flag.
FIRST_PASS_RULES = (
    Rule("RI08", "INV_RET_WHOLE_FLAG <> 'W'", "INV_RET_WHOLE_FLAG set to R.", SET, "INV_RET_WHOLE_FLAG", "'R'"),
)
STATUS_RULES = (
    *VERDICT_RULES[:7],
    Rule("RI09", "length(BILL_NUMBER) > 32", "Length of Bill Number greater than 32 characters."),
    Rule("RI10", "length(BILL_POSTAL_CODE) > 60", "Length of Bill Postal Code trimmed to 60 characters.", CUT,
         "BILL_POSTAL_CODE", "60"),
    Rule("RI11", "length(SHIP_FULL_NAME) > 256", "Length of Ship Full Name trimmed to 256 characters.", CUT,
         "SHIP_FULL_NAME", "256"),
    Rule("RI12", "length(SHIP_CITY) > 60", "Length of Ship City trimmed to 60 characters.", CUT, "SHIP_CITY", "60"),
    Rule("RI13", "length(SHIP_POSTAL_CODE) > 60", "Length of Ship Postal Code trimmed to 60 characters.", CUT,
         "SHIP_POSTAL_CODE", "60"),
    *VERDICT_RULES[8:16],
    _core("RI22", "substring(ITM_PART_NUMBER, 11, 12) = 'U'", "ITM_CORE_FLAG set to Y Rule-1."),
    _core("RI23", "contains(ITM_PART_DESC, 'BATTERY') AND ITM_QTY < 0 AND ITM_CORE_QTY < 0", "ITM_CORE_FLAG set to Y Rule-2."),
    _core("RI24", "contains(ITM_PART_DESC, 'BATTERY') AND ITM_QTY < 0 AND ITM_UNIT_CORE_COST <> 0", "ITM_CORE_FLAG set to Y Rule-3."),
    _core("RI25", "contains(ITM_PART_DESC, 'BATTERY') AND ITM_QTY < 0 AND ITM_UNIT_CORE_PRICE <> 0", "ITM_CORE_FLAG set to Y Rule-4."),
    _core("RI26", "contains(ITM_PART_DESC, 'CORE RETURN') AND ITM_QTY < 0 AND ITM_CORE_QTY < 0", "ITM_CORE_FLAG set to Y Rule-5."),
    _core("RI27", "contains(ITM_PART_DESC, 'CORE RETURN') AND ITM_QTY < 0 AND ITM_UNIT_CORE_COST <> 0", "ITM_CORE_FLAG set to Y Rule-6."),
    _core("RI28", "contains(ITM_PART_DESC, 'CORE RETURN') AND ITM_QTY < 0 AND ITM_UNIT_CORE_PRICE <> 0", "ITM_CORE_FLAG set to Y Rule-7."),
    _core("RI29", "substring(ITM_PART_NUMBER, 11, 12) = 'X' AND ITM_QTY < 0 AND ITM_UNIT_COST = ITM_UNIT_PRICE "
             "AND ITM_UNIT_COST <> ITM_NET_COST", "ITM_CORE_FLAG set to Y Rule-8."),
    Rule("RI30", "INV_REPAIR_ORDER_NUM IS NOT NULL", "ITM_TRANS_CLASS set to RO.", SET, "ITM_TRANS_CLASS", "'RO'"),
    Rule("RI31", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG <> '0'", "ITM_TRANS_CLASS set to CR Rule-1.", SET,
         "ITM_TRANS_CLASS", "'CR'"),
    Rule("RI32", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_TOTAL_TAX <> 0 AND INV_RET_WHOLE_FLAG IS NULL",
         "ITM_TRANS_CLASS set to CR Rule-2.", SET, "ITM_TRANS_CLASS", "'CR'"),
    Rule("RI33", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG <> '0' AND INV_RET_WHOLE_FLAG = 'W' AND TRANS_TYPE = 'REPAIRORDER'",
         "ITM_TRANS_CLASS set to CR Rule-3.", SET, "ITM_TRANS_CLASS", "'CR'"),
    Rule("RI34", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_RET_WHOLE_FLAG = 'R'",
         "ITM_TRANS_CLASS set to CR Rule-4.", SET, "ITM_TRANS_CLASS", "'CR'"),
    Rule("RI35", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND TRANS_TYPE <> 'REPAIRORDER' AND INV_RET_WHOLE_FLAG = 'W'",
         "ITM_TRANS_CLASS set to WH Rule-1.", SET, "ITM_TRANS_CLASS", "'WH'"),
    Rule("RI36", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_TOTAL_TAX = 0 AND INV_RET_WHOLE_FLAG IS NULL",
         "ITM_TRANS_CLASS set to WH Rule-2.", SET, "ITM_TRANS_CLASS", "'WH'"),
    Rule("RI37", "length(BILL_NUMBER) > 32", "BILL_NUMBER is greater than 32 characters."),
    Rule("RI38", "length(BILL_POSTAL_CODE) > 60", "BILL_POSTAL_CODE is greater than 60 characters.", CUT,
         "BILL_POSTAL_CODE", "60"),
    Rule("RI39", "ITM_QTY > 0 AND ITM_UNIT_PRICE > 0 AND ITM_OEM_SALE_FLAG = 'Y' AND ITM_NET_PRICE > 0 "
                 "AND INV_CLOSE_DATE IS NOT NULL", "CLS_CODE is set to I Rule-1.", SET, "CLS_CODE", "'I'"),
    Rule("RI40", "ITM_QTY > 0 AND ITM_UNIT_PRICE > 0 AND ITM_OEM_SALE_FLAG = 'Y' AND ITM_NET_PRICE > 0 "
                 f"AND SYSDATE >= INV_CLOSE_DATE AND SYSDATE - INV_CLOSE_DATE < {NINETY_DAYS_MS}",
         "CLS_CODE is set to A Rule-2.", SET, "CLS_CODE", "'A'"),
    Rule("RI41", "INV_RET_WHOLE_FLAG = 'W' AND BILL_BUS_PERSON_FLAG = '0' AND TRANS_TYPE <> 'REPAIRORDER'",
         "CUST_RET_WHOLESALE_FLAG is set to W Rule-1.", SET, "CUST_RET_WHOLESALE_FLAG", "'W'"),
    Rule("RI42", "INV_RET_WHOLE_FLAG <> 'W' AND INV_TOTAL_TAX = 0", "CUST_RET_WHOLESALE_FLAG is set to W Rule-2.",
         SET, "CUST_RET_WHOLESALE_FLAG", "'W'"),
    Rule("RI43", "IsDuplicate = 'Y'", "Exactly same invoice."),
    Rule("RI44", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_RET_WHOLE_FLAG = 'W' AND INV_TOTAL_TAX = 0",
         "ITM_WHOLESALE_FLAG set to Y Rule-1.", SET, "ITM_WHOLESALE_FLAG", "'Y'"),
    Rule("RI45", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG IS NULL AND INV_RET_WHOLE_FLAG = 'W' AND INV_TOTAL_TAX = 0",
         "ITM_WHOLESALE_FLAG set to Y Rule-2.", SET, "ITM_WHOLESALE_FLAG", "'Y'"),
    Rule("RI46", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_RET_WHOLE_FLAG = 'W' AND TRANS_TYPE <> 'REPAIRORDER'",
         "ITM_WHOLESALE_FLAG set to Y Rule-3.", SET, "ITM_WHOLESALE_FLAG", "'Y'"),
    Rule("RI47", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG IS NULL AND INV_RET_WHOLE_FLAG = 'W' AND TRANS_TYPE <> 'REPAIRORDER'",
         "ITM_WHOLESALE_FLAG set to Y Rule-4.", SET, "ITM_WHOLESALE_FLAG", "'Y'"),
    Rule("RI48", f"{_NO_RO} AND BILL_BUS_PERSON_FLAG = '0' AND INV_RET_WHOLE_FLAG IS NULL AND INV_TOTAL_TAX = 0",
         "ITM_WHOLESALE_FLAG set to Y Rule-5.", SET, "ITM_WHOLESALE_FLAG", "'Y'"),
    Rule("RI49", "upper(TRANS_TYPE) = 'REPAIRORDER'", "TRANS_CODE set to RO Rule-1.", SET, "TRANS_CODE", "'RO'"),
    Rule("RI50", "upper(TRANS_TYPE) = 'POINTOFSALE'", "TRANS_CODE set to PS Rule-2.", SET, "TRANS_CODE", "'PS'"),
    Rule("RI51", "upper(TRANS_TYPE) = 'BACKORDER'", "TRANS_CODE set to BO Rule-3.", SET, "TRANS_CODE", "'BO'"),
    Rule("RI52", "upper(TRANS_TYPE) = 'CREDIT'", "TRANS_CODE set to CR Rule-4.", SET, "TRANS_CODE", "'CR'"),
    Rule("RI53", "upper(TRANS_TYPE) = 'RETURN'", "TRANS_CODE set to RT Rule-5.", SET, "TRANS_CODE", "'RT'"),
    Rule("RI54", "upper(TRANS_TYPE) = 'REPAIRINTERNAL'", "TRANS_CODE set to RI Rule-6.", SET, "TRANS_CODE", "'RI'"),
    Rule("RI55", "upper(TRANS_TYPE) = 'INTERNALPARTS'", "TRANS_CODE set to IP Rule-7.", SET, "TRANS_CODE", "'IP'"),
)

# Columns the rules assign, with their value before any rule fires.
STATUS_DEFAULTS = {
    "ITM_CORE_FLAG": "N",
    "ITM_WHOLESALE_FLAG": "N",
    "ITM_TRANS_CLASS": None,
    "TRANS_CODE": None,
    "CLS_CODE": None,
    "CUST_RET_WHOLESALE_FLAG": "R",
    "CUST_ELIG_FLAG": None,
    "CUST_D2D_OVERRIDE_FLAG": None,
    "CUST_MATCHING_KEY": None,
    "CUST_MATCHING_PHONE": None,
}

VERDICT_COLUMNS = [
    "src_file", "src_line", "DLR_CODE", "INV_NUMBER", "ITM_LINE_NUM", "INV_CLOSE_DATE", "CI_INV_CLOSE_DATE",
    "IsDuplicate", "prc", "rule_ids",
]

# Feed columns that a verdict needs.
_READ = {*VERDICT_COLUMNS, *MATCH_KEY, *re.findall(r"\w+", " ".join(r.predicate for r in VERDICT_RULES))}
VERDICT_INPUTS = [c for c in INVOICE_COLUMNS if c in _READ]

FACT_COLUMNS = [
    "DLR_CODE", "INV_NUMBER", "INV_CLOSE_DATE", "ITM_LINE_NUM", "ITM_PART_NUMBER", "TRANS_TYPE", "PART_NUMBER",
    "PCAT_CODE", "PCAT_DESC", "PCAT_PRODUCT_GROUP", "DLR_NAME", "RGN_CODE", "ITM_NET_PRICE", "INV_TOTAL_PRICE",
    "YEAR", "YEARMONTH", "YEARQTR",
]
_FACT_TYPES = {
    "INV_CLOSE_DATE": T.LongType(), "ITM_LINE_NUM": T.IntegerType(), "ITM_NET_PRICE": T.DecimalType(18, 2),
    "INV_TOTAL_PRICE": T.DecimalType(18, 2), "YEAR": T.IntegerType(), "YEARQTR": T.IntegerType(),
}
FACT_SCHEMA = T.StructType([T.StructField(c, _FACT_TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS])

CUSTOMER_COLUMNS = [
    "DLR_CODE", "CUST_NUMBER", "CUST_FULL_NAME", "CUST_FIRST_NAME", "CUST_ADDRESS", "CUST_CITY", "CUST_STATE",
    "CUST_BUS_PHONE", "CUST_PERSONAL_EMAIL", "CLS_CODE",
]
CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS])

UPSERT_COLUMNS = [
    "DLR_CODE", "INV_NUMBER", "INV_CLOSE_DATE", "ITM_PART_NUMBER", "TRANS_TYPE", "ITM_LINE_NUM", "ITM_NET_PRICE",
    "CREATED_BY", "CREATED_DATE", "UPDATED_BY", "UPDATED_DATE", "DELETED_DATE",
]


# ---------------------------------------------------------------------------
# Building blocks


def with_types(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with dates as epoch ms and amounts as decimals."""
    return cleaned.withColumns(
        {
            **{c: parse_date_millis(c, DMY) for c in DATE_COLUMNS},
            **{c: parse_decimal(c) for c in AMOUNT_COLUMNS},
            "ITM_LINE_NUM": parse_int("ITM_LINE_NUM"),
        }
    )


def comparable_lines(invoice_history: DataFrame) -> DataFrame:
    """Per match key, the latest close date and version count of undeleted history lines."""
    live = invoice_history.filter(F.col("DELETED_DATE").isNull()).select(
        *[clean(k).alias(k) if k != "ITM_LINE_NUM" else F.col(k) for k in MATCH_KEY], "INV_CLOSE_DATE"
    )
    return live.groupBy(*MATCH_KEY).agg(
        F.max("INV_CLOSE_DATE").alias("CI_INV_CLOSE_DATE"), F.count(F.lit(1)).alias("history_versions")
    )


def compared_invoice_lines(feed: DataFrame, dealer_master: DataFrame, invoice_history: DataFrame) -> DataFrame:
    """Cleaned and typed lines with copies marked, the dealer's name and ``CI_*`` columns: the matched key and its latest earlier close date."""
    key = ("__h1", "__h2")
    typed = with_types(cleaned_feed(feed, "invoice_feed").select("*", *content_key(INVOICE_COLUMNS, key)))
    earlier = comparable_lines(invoice_history).withColumn("__ci_hit", F.lit(True))
    lines = mark_repeats(typed, key, look_up=lambda contents: match_earlier(contents, earlier, MATCH_KEY), look_up_by=MATCH_KEY).drop(*key)
    found = ["CI_INV_CLOSE_DATE", "history_versions"]
    lines = lookup(lines, dealer_names(dealer_master), "DLR_CODE")
    return lines.select(*[c for c in lines.columns if c not in (*found, "__ci_hit")], *found,
                        *[F.when(F.col("__ci_hit"), F.col(k)).alias(f"CI_{k}") for k in MATCH_KEY])


def validate_invoices(feed: DataFrame, dealer_master: DataFrame, invoice_history: DataFrame,
                      sysdate: int = RUN_TIME_MS) -> DataFrame:
    """Verdict of every invoice line from the rejection rules (no columns are repaired)."""
    lines = compared_invoice_lines(feed, dealer_master, invoice_history).withColumn("SYSDATE", F.lit(sysdate).cast("long"))
    return apply_rules(lines, VERDICT_RULES)


def invoice_verdict_table(tables: Tables) -> DataFrame:
    return validate_invoices(tables.invoice_feed, tables.dealer_master, tables.invoice_history)


def catalog_match(lines: DataFrame, part_master: DataFrame) -> DataFrame:
    """Resolve dealer part numbers against the catalog: cleaned form, then without affixes, then the DMS form.

    Adds ``PART_NUMBER``, ``match_step`` (1-3) and ``PART_MATCHED``.  The
    catalog is reduced to distinct numbers, so a repeated part never multiplies lines.
    """
    c1 = remove_chars(F.col("ITM_PART_NUMBER"))
    c2 = F.regexp_replace(F.regexp_replace(c1, r"^(DT|PK)", ""), r"DSP$", "")
    cands = lines.withColumns({"__c1": c1, "__c2": c2, "__c3": F.col("ITM_PART_NUMBER_DMS")})
    catalog = part_numbers(part_master)
    for i in (1, 2, 3):
        cands = cands.join(
            catalog.select(F.col("PART_NUMBER").alias(f"__c{i}"), F.lit(i).alias(f"__m{i}")), f"__c{i}", "left"
        )
    step = F.coalesce(F.col("__m1"), F.col("__m2"), F.col("__m3"))
    part = F.when(step == 1, F.col("__c1")).when(step == 2, F.col("__c2")).when(step == 3, F.col("__c3"))
    return cands.withColumns({"match_step": step.cast("int"), "PART_NUMBER": part}).drop(
        "__c1", "__c2", "__c3", "__m1", "__m2", "__m3"
    )


def part_attributes(part_master: DataFrame, part_category: DataFrame) -> DataFrame:
    """One row per cleaned catalog number with its description, groups, category code and category attributes."""
    parts = pick_per_key(
        part_master.select(clean("PART_NUMBER").alias("PART_NUMBER"), "PCAT_CODE", "PART_DESCRIPTION", "PART_INTG", "PART_SPG"),
        ["PART_NUMBER"], [F.col("PCAT_CODE").isNull(), F.col("PCAT_CODE")], largest=False,
    )
    cats = part_category.select("PCAT_CODE", "PCAT_DESC", "PCAT_PRODUCT_GROUP")
    return lookup(parts, cats, "PCAT_CODE")


def calendar_columns(date_ms_col: str) -> dict:
    d = millis_to_date(F.col(date_ms_col))
    return {"YEAR": F.year(d), "YEARMONTH": year_month(d), "YEARQTR": F.quarter(d)}


def build_invoice_fact(verdicts: DataFrame, dealer_master: DataFrame, part_master: DataFrame,
                       part_category: DataFrame) -> DataFrame:
    ok = verdicts.filter(F.col("prc") == "SUCCESS").drop("DLR_NAME")
    matched = catalog_match(ok, part_master)
    enriched = lookup(matched, part_attributes(part_master, part_category), "PART_NUMBER")
    dealers = dealer_rows(dealer_master, cleaned=False).select("DLR_CODE", "DLR_NAME", "RGN_CODE")
    enriched = lookup(enriched, dealers, "DLR_CODE")
    return enriched.withColumns(calendar_columns("INV_CLOSE_DATE")).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )


def assign_customer_number(df: DataFrame) -> DataFrame:
    """Keeps a sent ``CUST_NUMBER``; otherwise derives a stable one from dealer and billing identity."""
    ident = ["BILL_FULL_NAME", "BILL_ADDRESS", "BILL_CITY", "BILL_STATE", "BILL_BUS_PHONE"]
    all_null = F.lit(True)
    for c in ident:
        all_null = all_null & F.col(c).isNull()
    digest = F.upper(F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ["DLR_CODE", *ident]])))
    derived = F.when(all_null, F.concat(F.lit("PAIQ00"), F.coalesce(F.col("DLR_CODE"), F.lit("")))).otherwise(
        F.concat(F.lit("PAIQX"), digest)
    )
    return df.withColumns(
        {"assigned": F.col("CUST_NUMBER").isNull(), "CUST_NUMBER": F.coalesce(F.col("CUST_NUMBER"), derived)}
    )


def customer_class(sysdate: int = RUN_TIME_MS):
    sale = (
        (F.col("ITM_QTY") > 0) & (F.col("ITM_UNIT_PRICE") > 0) & (F.col("ITM_NET_PRICE") > 0)
        & (F.col("ITM_OEM_SALE_FLAG") == "Y")
    )
    age = F.lit(sysdate) - F.col("INV_CLOSE_DATE")
    recent = (age >= 0) & (age < NINETY_DAYS_MS)
    return F.when(sale & recent, F.lit("A")).when(sale & F.col("INV_CLOSE_DATE").isNotNull(), F.lit("I"))


def build_invoice_customers(verdicts: DataFrame) -> DataFrame:
    """One customer per dealer and customer number, from its latest accepted invoice line."""
    ok = assign_customer_number(verdicts.filter(F.col("prc") == "SUCCESS"))
    slim = ok.select(
        "DLR_CODE", "CUST_NUMBER", *ARRIVAL_ORDER,
        F.col("BILL_FULL_NAME").alias("CUST_FULL_NAME"), F.col("BILL_FIRST_NAME").alias("CUST_FIRST_NAME"),
        F.col("BILL_ADDRESS").alias("CUST_ADDRESS"), F.col("BILL_CITY").alias("CUST_CITY"),
        F.col("BILL_STATE").alias("CUST_STATE"), F.col("BILL_BUS_PHONE").alias("CUST_BUS_PHONE"),
        F.col("BILL_EMAIL").alias("CUST_PERSONAL_EMAIL"), customer_class().alias("CLS_CODE"),
    )
    return latest_per_key(slim, ["DLR_CODE", "CUST_NUMBER"]).select(*CUSTOMER_COLUMNS)


def upsert_lines(history: DataFrame, incoming: DataFrame, keys, run_user: str = RUN_USER,
                 run_ms: int = RUN_TIME_MS) -> DataFrame:
    """Replace every stored row of an incoming key with the incoming rows; keep first creation stamps.

    Keys compare null-safe.  Stored rows of other keys pass unchanged.
    """
    created = pick_per_key(
        history.select(*keys, "CREATED_DATE", "CREATED_BY"), keys, [F.col("CREATED_DATE"), F.col("CREATED_BY")],
        largest=False,
    ).withColumnsRenamed({"CREATED_DATE": "__cd", "CREATED_BY": "__cb"})
    inc_keys = incoming.select(*keys).distinct()
    cond = None
    for k in keys:
        c = history[k].eqNullSafe(inc_keys[k])
        cond = c if cond is None else cond & c
    kept = history.join(inc_keys, cond, "left_anti")
    cond2 = None
    for k in keys:
        c = incoming[k].eqNullSafe(created[k])
        cond2 = c if cond2 is None else cond2 & c
    stamped = incoming.join(created, cond2, "left").select(
        incoming["*"], F.col("__cd"), F.col("__cb")
    ).withColumns(
        {
            "CREATED_BY": F.coalesce(F.col("__cb"), F.lit(run_user)),
            "CREATED_DATE": F.coalesce(F.col("__cd"), F.lit(run_ms).cast("long")),
            "UPDATED_BY": F.lit(run_user),
            "UPDATED_DATE": F.lit(run_ms).cast("long"),
            "DELETED_BY": F.lit(None).cast("string"),
            "DELETED_DATE": F.lit(None).cast("long"),
        }
    ).drop("__cd", "__cb")
    return kept.unionByName(stamped, allowMissingColumns=True)


def full_invoice_status(feed: DataFrame, dealer_master: DataFrame, part_master: DataFrame,
                        invoice_history: DataFrame, sysdate: int = RUN_TIME_MS) -> DataFrame:
    """Every invoice line through all 55 rules: verdicts, messages and derived flags, classes and codes."""
    lines = compared_invoice_lines(feed, dealer_master, invoice_history).drop("history_versions")
    lines = catalog_match(lines, part_master).withColumn(
        "ITM_OEM_SALE_FLAG", F.when(F.col("PART_NUMBER").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))
    )
    lines = lines.withColumns(
        {
            "SYSDATE": F.lit(sysdate).cast("long"),
            **calendar_columns("INV_CLOSE_DATE"),
            **{c: F.lit(v).cast("string") for c, v in STATUS_DEFAULTS.items()},
        }
    )
    first = apply_rules(lines, FIRST_PASS_RULES, prc="__prc0", rule_ids="__ids0", inference="__inf0")
    second = apply_rules(first, STATUS_RULES)
    return second.withColumns(
        {
            "rule_ids": F.array_sort(F.concat(F.col("__ids0"), F.col("rule_ids"))),
            "inference": F.concat_ws(" ", F.nullif(F.col("__inf0"), F.lit("")), F.nullif(F.col("inference"), F.lit(""))),
        }
    ).drop("__prc0", "__ids0", "__inf0")


# ---------------------------------------------------------------------------
# Queries


def invoice_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice line's verdict from the rejection rules, with the ids of the rules it fails."""
    return invoice_verdict_table(Tables(spark, root)).select(*VERDICT_COLUMNS)


def invoice_status(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line through the whole catalog, with repaired and derived columns and messages."""
    t = Tables(spark, root)
    st = full_invoice_status(t.invoice_feed, t.dealer_master, t.part_master, t.invoice_history)
    return st.select(
        "src_file", "src_line", *LINE_KEY, "INV_RET_WHOLE_FLAG", "BILL_POSTAL_CODE", "SHIP_FULL_NAME", "SHIP_CITY",
        "SHIP_POSTAL_CODE", "PART_NUMBER", "ITM_OEM_SALE_FLAG", *STATUS_DEFAULTS.keys(), "YEAR", "YEARMONTH",
        "YEARQTR", "CI_INV_CLOSE_DATE", "IsDuplicate", "prc", "inference", "rule_ids",
    )


def comparable_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = t.invoice_feed.select(
        "src_file", "src_line", *[clean(k).alias(k) for k in MATCH_KEY if k != "ITM_LINE_NUM"],
        parse_int(clean("ITM_LINE_NUM")).alias("ITM_LINE_NUM"),
    )
    out = lines.join(comparable_lines(t.invoice_history), MATCH_KEY, "left")
    return out.select(
        "src_file", "src_line", *MATCH_KEY, "CI_INV_CLOSE_DATE",
        F.coalesce(F.col("history_versions"), F.lit(0)).cast("long").alias("history_versions"),
    ).select("src_file", "src_line", "DLR_CODE", "INV_NUMBER", "ITM_PART_NUMBER", "TRANS_TYPE", "ITM_LINE_NUM",
             "CI_INV_CLOSE_DATE", "history_versions")


def invoice_duplicate_marks(spark: SparkSession, root: str) -> DataFrame:
    feed = cleaned_feed(Tables(spark, root).invoice_feed, "invoice_feed")
    return mark_copies(feed, INVOICE_COLUMNS, copies="copies").select(
        "src_file", "src_line", "DLR_CODE", "INV_NUMBER", "copies", "IsDuplicate"
    )


def invoice_calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    feed = Tables(spark, root).invoice_feed
    df = feed.select("src_file", "src_line", "INV_CLOSE_DATE",
                     parse_date_millis("INV_CLOSE_DATE", DMY).alias("INV_CLOSE_DATE_MS"))
    return df.withColumns(calendar_columns("INV_CLOSE_DATE_MS"))


def customer_number_assignment(spark: SparkSession, root: str) -> DataFrame:
    feed = cleaned_feed(Tables(spark, root).invoice_feed, "invoice_feed")
    return assign_customer_number(feed).select("src_file", "src_line", "DLR_CODE", "CUST_NUMBER", "assigned")


def invoice_part_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct dealer part number pair resolved to a catalog part, with its line count."""
    t = Tables(spark, root)
    pairs = (
        t.invoice_feed.select(clean("ITM_PART_NUMBER").alias("ITM_PART_NUMBER"),
                              clean("ITM_PART_NUMBER_DMS").alias("ITM_PART_NUMBER_DMS"))
        .groupBy("ITM_PART_NUMBER", "ITM_PART_NUMBER_DMS")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    m = catalog_match(pairs, t.part_master)
    return m.select(
        "ITM_PART_NUMBER", "ITM_PART_NUMBER_DMS", "PART_NUMBER", "match_step",
        F.when(F.col("PART_NUMBER").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("ITM_OEM_SALE_FLAG"),
        "lines",
    )


def invoice_fact(spark: SparkSession, root: str) -> DataFrame:
    """Accepted invoice lines with dealer, matched part, category and calendar attributes."""
    t = Tables(spark, root)
    return build_invoice_fact(invoice_verdict_table(t), t.dealer_master, t.part_master, t.part_category)


def invoice_customers(spark: SparkSession, root: str) -> DataFrame:
    return build_invoice_customers(invoice_verdict_table(Tables(spark, root)))


def invoice_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Newly accepted fact lines merged into the stored invoice target."""
    t = Tables(spark, root)
    incoming = invoice_fact(spark, root)
    merged = upsert_lines(t.invoice_history, incoming, LINE_KEY)
    return merged.select(*UPSERT_COLUMNS)


def invoice_revenue_by_close_date(spark: SparkSession, root: str) -> DataFrame:
    """Total price per close date over the stored invoice target as stored (the project's SQL report)."""
    t = Tables(spark, root)
    t.invoice_history.select("INV_CLOSE_DATE", "INV_TOTAL_PRICE").createOrReplaceTempView("InvoiceAll")
    return spark.sql(
        "SELECT INV_CLOSE_DATE, CAST(sum(INV_TOTAL_PRICE) AS DECIMAL(28,2)) AS total_price "
        "FROM InvoiceAll GROUP BY INV_CLOSE_DATE"
    )


def invoice_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    h = Tables(spark, root).invoice_history
    return h.agg(
        F.sum("INV_TOTAL_PRICE").cast("decimal(28,2)").alias("total_price"), F.count(F.lit(1)).alias("rows")
    )


def current_invoice_lines(invoice_history: DataFrame) -> DataFrame:
    """Current row per line key (nulls equal) with the key's version count; soft-deleted keys dropped."""
    picked = pick_per_key(
        invoice_history, LINE_KEY,
        [F.col("UPDATED_DATE"), F.col("CREATED_DATE"), F.col("ITM_NET_PRICE")], largest=True, count_as="versions",
    )
    return picked.filter(F.col("DELETED_DATE").isNull())


def current_history_rows(spark: SparkSession, root: str) -> DataFrame:
    cur = current_invoice_lines(Tables(spark, root).invoice_history)
    return cur.select(*LINE_KEY, "ITM_NET_PRICE", "UPDATED_DATE", "versions")


def dealer_monthly_parts_revenue(spark: SparkSession, root: str) -> DataFrame:
    cur = current_invoice_lines(Tables(spark, root).invoice_history)
    return cur.groupBy("DLR_CODE", "YEARMONTH").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ITM_QTY").alias("quantity"),
        F.sum("ITM_NET_PRICE").cast("decimal(28,2)").alias("net_revenue"),
    )


def category_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted invoice lines per part category and close month: lines, net price, net cost and margin.

    Lines are resolved to catalog parts as in the invoice fact; unresolved parts and parts
    without a category form the null category.
    """
    t = Tables(spark, root)
    ok = invoice_verdict_table(t).filter(F.col("prc") == "SUCCESS").drop("DLR_NAME")
    matched = lookup(catalog_match(ok, t.part_master), part_attributes(t.part_master, t.part_category), "PART_NUMBER")
    monthly = matched.withColumns(calendar_columns("INV_CLOSE_DATE")).groupBy("PCAT_CODE", "YEARMONTH").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ITM_NET_PRICE").cast("decimal(28,2)").alias("net_price"),
        F.sum("ITM_NET_COST").cast("decimal(28,2)").alias("net_cost"),
    )
    margin = (F.col("net_price") - F.col("net_cost")).cast("decimal(28,2)")
    share = F.when(F.col("net_price") != 0, margin.cast("double") / F.col("net_price").cast("double"))
    return monthly.withColumns({"margin": margin, "margin_share": share})


def rule_examples(spark: SparkSession, root: str) -> DataFrame:
    """The first five lines flagged by each invoice rule, in arrival order."""
    v = invoice_verdict_table(Tables(spark, root))
    flagged = v.select("src_file", "src_line", "file_ts", "DLR_CODE", "INV_NUMBER", F.explode("rule_ids").alias("rule_id"))
    top = first_k_per_group(flagged, ["rule_id"], [F.col(c) for c in ARRIVAL_ORDER], 5, "rank")
    return top.select("rule_id", F.col("rank").cast("int"), "src_file", "src_line", "DLR_CODE", "INV_NUMBER")


def feed_numeric_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Quantities and line numbers the lenient way: empty means zero, junk means null."""
    from dealerflow.functions.parse import lenient_double, lenient_int

    feed = Tables(spark, root).invoice_feed
    vals = {"ITM_LINE_NUM": lenient_int("ITM_LINE_NUM"), "ITM_QTY": lenient_double("ITM_QTY"),
            "ITM_CORE_QTY": lenient_double("ITM_CORE_QTY")}
    bad = sum((F.when(v.isNull(), 1).otherwise(0) for v in vals.values()), F.lit(0)).cast("int")
    return feed.select("src_file", "src_line", *[v.alias(k) for k, v in vals.items()], bad.alias("bad"))
