"""Vehicle-sales feed: validation, the three sales targets and sales reports.

A deal is keyed by ``DLR_CODE, DEAL_NUMBER, VIN``.  Dealers re-send deals, so
the targets are built from the version last received per deal.  Packed lists
(``SALES_PEOPLE``, ``TRADE_VEHICLES``, ``SVF_FEATURE_DESC``) are unpacked with
``split`` and generators, never with Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.parse import MDY, parse_date_millis, parse_signed_decimal, millis_to_date, year_month
from dealerflow.functions.text import clean, field, is_blank, split_items
from dealerflow.operators.lookup import dealer_names, lookup, match_earlier
from dealerflow.operators.order import content_key, latest_per_key, mark_copies, mark_repeats, pick_per_key
from dealerflow.operators.rules import NOTE, Rule, apply_rules
from dealerflow.operators.sequence import consecutive_changes
from dealerflow.plans.common import cleaned_feed, current_versions
from dealerflow.sources.tables import VEHICLE_SALES_COLUMNS, Tables

DEAL_KEY = ["DLR_CODE", "DEAL_NUMBER", "VIN"]

# Vehicle-sales rules: id, predicate on the cleaned row, action, message.
SALES_RULES = (
    Rule("RV01", "PURCHASE_ORDER_DATE < PREV_PURCHASE_ORDER_DATE",
         "Incoming Purchase Order Date less than Previous Purchase Order Date"),
    Rule("RV02", "length(VIN) <> 17", "Length of VIN is not equal to 17."),
    Rule("RV03", "VIN IS NULL", "VEH VIN is Null."),
    Rule("RV04", "MAKE NOT IN ('AUDI', 'VOLKSWAGEN')", "MAKE is not equal to AUDI or VOLKSWAGEN."),
    Rule("RV05", "DLR_NAME IS NULL", "Dealer Name is null."),
    Rule("RV06", "IsDuplicate = 'Y'", "It is duplicate row."),
    Rule("RV07", "MAKE IS NULL", "MAKE is null", NOTE),
    Rule("RV08", "MODEL IS NULL", "MODEL is null", NOTE),
    Rule("RV09", "MODEL_YEAR IS NULL", "MODEL_YEAR is null", NOTE),
    Rule("RV10", "BUYER_ID IS NULL", "BUYER_ID is null", NOTE),
)

STATUS_COLUMNS = [
    "src_file", "src_line", "DLR_CODE", "DEAL_NUMBER", "VIN", "MAKE", "PURCHASE_ORDER_DATE",
    "PREV_PURCHASE_ORDER_DATE", "DLR_NAME", "IsDuplicate", "prc", "rule_ids",
]

TRADE_FIELDS = (
    "STV_VIN", "STV_TYPE_CODE", "STV_MAKE", "STV_MODEL", "STV_MODEL_YEAR", "STV_TRIM_LVL",
    "STV_SUBTRIM_LVL", "STV_EXT_COLOR_DESC", "STV_BODY_DESC", "STV_DOOR_CNT",
    "STV_TRANSMISSION_DESC", "STV_ENGINE_DESC", "STV_MODEL_CODE", "STV_ALLOWANCE_AMT",
    "STV_CASH_VALUE", "STV_PAYOFF_AMT", "STV_NET_AMT",
)
SALESPERSON_FIELDS = (
    "SDE_EMP_ID", "SDE_SALUTATION", "SDE_FIRST_NAME", "SDE_MIDDLE_NAME", "SDE_LAST_NAME",
    "SDE_SUFFIX", "SDE_FULL_NAME",
)

TRANSACTION_COLUMNS = [*DEAL_KEY, *TRADE_FIELDS, "EMP_ID", "EMP_TYPE", "EMP_NAME"]
TRANSACTIONS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRANSACTION_COLUMNS])
FEATURES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("VIN", "DLR_CODE", "DEAL_NUMBER", "SVF_FEATURE_DESC")]
)
EMPLOYEES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in
     ("DLR_CODE", "SDE_EMP_ID", "SDE_TYPE", "SDE_FIRST_NAME", "SDE_LAST_NAME", "SDE_FULL_NAME", "IS_NEW")]
)


# ---------------------------------------------------------------------------
# Validation


def previous_po_dates(sales_history: DataFrame) -> DataFrame:
    """Purchase order date of the current version per deal of the earlier sales target."""
    cur = current_versions(
        sales_history, DEAL_KEY, ["UPDATED_DATE", "PURCHASE_ORDER_DATE"], ["PURCHASE_ORDER_DATE"]
    )
    return cur.withColumnRenamed("PURCHASE_ORDER_DATE", "PREV_PURCHASE_ORDER_DATE")


def validate_sales(feed: DataFrame, dealer_master: DataFrame, sales_history: DataFrame) -> DataFrame:
    """Status table of the sales feed: every row, cleaned, with verdict and rule ids.

    Steps: clean, mark copies, parse the purchase order date, look up the dealer
    name and the previous purchase order date, then apply the rules.
    """
    key = ("__h1", "__h2")
    cleaned = cleaned_feed(feed, "vehicle_sales_feed").select("*", *content_key(VEHICLE_SALES_COLUMNS, key))
    earlier = previous_po_dates(sales_history)
    marked = mark_repeats(cleaned, key, look_up=lambda contents: match_earlier(contents, earlier, DEAL_KEY), look_up_by=DEAL_KEY).drop(*key)
    parsed = marked.withColumns(
        {
            "PURCHASE_ORDER_TEXT": F.col("PURCHASE_ORDER_DATE"),
            "PURCHASE_ORDER_DATE": parse_date_millis("PURCHASE_ORDER_DATE", MDY),
        }
    )
    with_dealer = lookup(parsed, dealer_names(dealer_master), "DLR_CODE")
    previous = "PREV_PURCHASE_ORDER_DATE"
    return apply_rules(with_dealer.select(*[c for c in with_dealer.columns if c != previous], previous), SALES_RULES)


def sales_status(tables: Tables) -> DataFrame:
    return validate_sales(tables.vehicle_sales_feed, tables.dealer_master, tables.sales_history)


def accepted_latest_deals(status: DataFrame) -> DataFrame:
    """SUCCESS rows reduced to the version last received per deal key."""
    return latest_per_key(status.filter(F.col("prc") == "SUCCESS"), DEAL_KEY)


def add_deal_columns(rows: DataFrame, deals: DataFrame) -> DataFrame:
    """``rows`` with the further columns of their deal; ``deals`` has one row per deal.

    Parts of the deal key that are missing on both sides match.
    """
    right = deals.withColumnsRenamed({k: f"__{k}" for k in DEAL_KEY})
    same = F.lit(True)
    for k in DEAL_KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    return rows.join(right, same, "left").drop(*[f"__{k}" for k in DEAL_KEY])


# ---------------------------------------------------------------------------
# Targets


def build_vehicle_features(status: DataFrame) -> DataFrame:
    """One row per listed feature of the latest accepted sale of each VIN.

    Rows without a feature list are dropped before the latest row is chosen.
    """
    ok = status.filter((F.col("prc") == "SUCCESS") & F.col("SVF_FEATURE_DESC").isNotNull())
    latest = latest_per_key(ok.select("VIN", "DLR_CODE", "DEAL_NUMBER", "SVF_FEATURE_DESC", *_arrival_cols()), ["VIN"])
    return latest.select(
        "VIN", "DLR_CODE", "DEAL_NUMBER", F.explode(split_items("SVF_FEATURE_DESC", "|")).alias("SVF_FEATURE_DESC")
    )


def _arrival_cols():
    return ["file_ts", "src_file", "src_line"]


def _trade_struct(item) -> F.Column:
    parts = F.split(item, "~")
    return F.struct(*[field(parts, i).alias(n) for i, n in enumerate(TRADE_FIELDS)])


def build_sales_transactions(status: DataFrame) -> DataFrame:
    """Latest accepted deal version × distinct trade-ins × distinct salespeople and managers."""
    deals = accepted_latest_deals(status)
    null_trade = F.struct(*[F.lit(None).cast("string").alias(n) for n in TRADE_FIELDS])
    trades = F.when(
        F.col("TRADE_VEHICLES").isNull(), F.array(null_trade)
    ).otherwise(F.array_distinct(F.transform(split_items("TRADE_VEHICLES", "|"), _trade_struct)))

    emp = T.StructType([T.StructField(n, T.StringType()) for n in ("EMP_ID", "EMP_TYPE", "EMP_NAME")])

    def person(item):
        parts = F.split(item, "~")
        emp_id = field(parts, 0)
        return F.struct(
            emp_id.alias("EMP_ID"),
            F.when(emp_id.isNotNull() & (emp_id != ""), F.lit("P")).alias("EMP_TYPE"),
            field(parts, 6).alias("EMP_NAME"),
        )

    null_emp = F.lit(None).cast(emp)
    people = F.when(F.col("SALES_PEOPLE").isNull(), F.array(null_emp)).otherwise(
        F.transform(split_items("SALES_PEOPLE", "|"), person)
    )

    def manager(id_col, name_col, kind):
        return F.when(
            F.length(F.trim(F.col(id_col))) > 0,
            F.array(F.struct(F.col(id_col).alias("EMP_ID"), F.lit(kind).alias("EMP_TYPE"), F.col(name_col).alias("EMP_NAME"))),
        ).otherwise(F.array().cast(T.ArrayType(emp)))

    employees = F.array_distinct(F.concat(
        people.cast(T.ArrayType(emp)),
        manager("SALES_MGR_ID", "SALES_MGR_FULL_NAME", "M"),
        manager("FI_MGR_ID", "FI_MGR_FULL_NAME", "F"),
    ))
    exploded = (
        deals.select(*DEAL_KEY, trades.alias("__t"), employees.alias("__e"))
        .select(*DEAL_KEY, F.explode("__t").alias("__t"), "__e")
        .select(*DEAL_KEY, "__t.*", F.explode("__e").alias("__e"))
        .select(*DEAL_KEY, *TRADE_FIELDS, "__e.*")
    )
    # Trade-ins and employees are distinct within each deal and each deal key occurs once, so the
    # exploded rows are already distinct: no shuffle is needed to de-duplicate them.
    return exploded.select(*TRANSACTION_COLUMNS)


def employee_candidates(deals: DataFrame) -> DataFrame:
    """Salespeople and both managers of each deal, one row each, with their role and list position."""

    def person(item, pos):
        parts = F.split(item, "~")
        return F.struct(
            *[field(parts, i).alias(n) for i, n in enumerate(SALESPERSON_FIELDS)],
            F.lit("P").alias("SDE_TYPE"),
            F.lit(1).alias("__role"),
            pos.alias("__pos"),
        )

    def manager(prefix, kind, rank):
        return F.struct(
            F.col(f"{prefix}_ID").alias("SDE_EMP_ID"),
            F.lit(None).cast("string").alias("SDE_SALUTATION"),
            F.col(f"{prefix}_FIRST_NAME").alias("SDE_FIRST_NAME"),
            F.lit(None).cast("string").alias("SDE_MIDDLE_NAME"),
            F.col(f"{prefix}_LAST_NAME").alias("SDE_LAST_NAME"),
            F.lit(None).cast("string").alias("SDE_SUFFIX"),
            F.col(f"{prefix}_FULL_NAME").alias("SDE_FULL_NAME"),
            F.lit(kind).alias("SDE_TYPE"),
            F.lit(rank).alias("__role"),
            F.lit(0).alias("__pos"),
        )

    people = F.coalesce(
        F.transform(split_items("SALES_PEOPLE", "|"), lambda x, i: person(x, i)),
        F.array(),
    )
    cands = F.concat(people, F.array(manager("SALES_MGR", "M", 2), manager("FI_MGR", "F", 3)))
    return (
        deals.select("DLR_CODE", *_arrival_cols(), F.explode(cands).alias("__c"))
        .select("DLR_CODE", *_arrival_cols(), "__c.*")
        .filter(~is_blank("SDE_EMP_ID"))
    )


def known_employees(sales_history: DataFrame) -> DataFrame:
    return (
        sales_history.select(clean("DLR_CODE").alias("DLR_CODE"), clean("EMP_ID").alias("EMP_ID"))
        .filter(F.col("EMP_ID").isNotNull())
        .distinct()
        .withColumn("__known", F.lit(True))
    )


def flag_new(df: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """``IS_NEW`` is 'Y' when (DLR_CODE, id) is absent from ``known``, else 'N'."""
    k = known.withColumnRenamed("EMP_ID", id_col)
    return (
        df.join(k, ["DLR_CODE", id_col], "left")
        .withColumn("IS_NEW", F.when(F.col("__known"), F.lit("N")).otherwise(F.lit("Y")))
        .drop("__known")
    )


def build_sales_employees(status: DataFrame, sales_history: DataFrame) -> DataFrame:
    """One row per dealer and employee id across salespeople and managers of the latest accepted deals."""
    cands = employee_candidates(accepted_latest_deals(status))
    order = [F.col("file_ts"), F.col("src_file"), F.col("src_line"), F.col("__role"), F.col("__pos")]
    best = pick_per_key(cands, ["DLR_CODE", "SDE_EMP_ID"], order, largest=True)
    flagged = flag_new(best, known_employees(sales_history), "SDE_EMP_ID")
    return flagged.select(*EMPLOYEES_SCHEMA.names)


# ---------------------------------------------------------------------------
# Queries over the tables of one data folder


def vehicle_sales_status(spark: SparkSession, root: str) -> DataFrame:
    """Every sales feed row with its verdict and the ids of the rules it meets."""
    return sales_status(Tables(spark, root)).select(*STATUS_COLUMNS)


def vehicle_features(spark: SparkSession, root: str) -> DataFrame:
    return build_vehicle_features(sales_status(Tables(spark, root)))


def sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_transactions(sales_status(Tables(spark, root)))


def sales_employees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_sales_employees(sales_status(t), t.sales_history)


def latest_deal_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version last received per deal key, with the number of versions sent."""
    feed = Tables(spark, root).vehicle_sales_feed
    keyed = feed.select(
        *[clean(k).alias(k) for k in DEAL_KEY], "src_file", "src_line", "file_ts", "DEAL_STATUS", "PURCHASE_ORDER_DATE"
    )
    latest = latest_per_key(keyed, DEAL_KEY, count_as="versions")
    return latest.select(*DEAL_KEY, "src_file", "src_line", "DEAL_STATUS", "PURCHASE_ORDER_DATE", "versions")


def latest_trade_ins(feed: DataFrame) -> DataFrame:
    """Distinct trade-in items of the latest version of each deal, with amounts as decimals."""
    keyed = feed.select(*[clean(k).alias(k) for k in DEAL_KEY], "TRADE_VEHICLES", *_arrival_cols())
    latest = latest_per_key(keyed, DEAL_KEY)
    items = F.array_distinct(
        F.filter(split_items("TRADE_VEHICLES", "|"), lambda x: F.length(F.trim(x)) > 0)
    )
    exploded = latest.select(*DEAL_KEY, F.explode(items).alias("__item")).withColumn("__f", F.split("__item", "~"))
    return exploded.select(
        *DEAL_KEY,
        clean(field("__f", 0)).alias("STV_VIN"),
        clean(field("__f", 2)).alias("STV_MAKE"),
        *[parse_signed_decimal(field("__f", i)).alias(n) for i, n in
          ((13, "STV_ALLOWANCE_AMT"), (14, "STV_CASH_VALUE"), (15, "STV_PAYOFF_AMT"), (16, "STV_NET_AMT"))],
    )


def trade_in_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return latest_trade_ins(Tables(spark, root).vehicle_sales_feed)


def trade_in_summary_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Trade-ins of latest deal versions by make: count, allowance total and average, payoff total."""
    t = latest_trade_ins(Tables(spark, root).vehicle_sales_feed)
    return t.groupBy("STV_MAKE").agg(
        F.count(F.lit(1)).alias("trade_ins"),
        F.sum("STV_ALLOWANCE_AMT").cast("decimal(28,2)").alias("allowance"),
        F.avg(F.col("STV_ALLOWANCE_AMT").cast("double")).alias("avg_allowance"),
        F.sum("STV_PAYOFF_AMT").cast("decimal(28,2)").alias("payoff"),
    )


def previous_po_date(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keyed = t.vehicle_sales_feed.select("src_file", "src_line", *[clean(k).alias(k) for k in DEAL_KEY])
    out = match_earlier(keyed, previous_po_dates(t.sales_history), DEAL_KEY)
    return out.select("src_file", "src_line", *DEAL_KEY, "PREV_PURCHASE_ORDER_DATE")


def new_employee_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer employee named in the sales feed, flagged new or already known."""
    t = Tables(spark, root)
    feed = t.vehicle_sales_feed
    ids = F.concat(
        F.coalesce(F.transform(split_items("SALES_PEOPLE", "|"), lambda x: field(F.split(x, "~"), 0)), F.array()),
        F.array(F.col("SALES_MGR_ID"), F.col("FI_MGR_ID")),
    )
    emps = (
        feed.select(clean("DLR_CODE").alias("DLR_CODE"), F.explode(ids).alias("EMP_ID"))
        .withColumn("EMP_ID", clean("EMP_ID"))
        .filter(F.col("EMP_ID").isNotNull())
        .distinct()
    )
    return flag_new(emps, known_employees(t.sales_history), "EMP_ID").select("DLR_CODE", "EMP_ID", "IS_NEW")


def feed_date_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Sales feed date strings as epoch milliseconds; bad_dates counts non-blank values that did not parse."""
    feed = Tables(spark, root).vehicle_sales_feed
    cols = ["PURCHASE_ORDER_DATE", "CONTRACT_DATE", "DELIVERY_DATE"]
    parsed = {c: parse_date_millis(c, MDY) for c in cols}
    bad = sum(
        (F.when(clean(c).isNotNull() & parsed[c].isNull(), 1).otherwise(0) for c in cols), F.lit(0)
    ).cast("int")
    return feed.select("src_file", "src_line", *[parsed[c].alias(c) for c in cols], bad.alias("bad_dates"))


def resent_deal_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each re-sent deal, the columns that changed between consecutive distinct versions.

    Versions are numbered and compared by a range-partitioned scan, so a deal key
    with very many versions (for example rows whose key parts are all null) is spread
    over many tasks.
    """
    feed = cleaned_feed(Tables(spark, root).vehicle_sales_feed, "vehicle_sales_feed")
    versions = mark_copies(feed, VEHICLE_SALES_COLUMNS, flag="__dup").filter(F.col("__dup") == "N").drop("__dup")
    numbered = consecutive_changes(versions, DEAL_KEY, _arrival_cols(), VEHICLE_SALES_COLUMNS)
    return numbered.filter(F.col("version") > 1).select(
        *DEAL_KEY, "version", "src_file", "src_line", "changed_columns"
    )


def accepted_deal_amounts(status: DataFrame) -> DataFrame:
    """Latest accepted deal versions with purchase month and amounts as decimals."""
    deals = accepted_latest_deals(status)
    month = year_month(millis_to_date(F.col("PURCHASE_ORDER_DATE")))
    return deals.withColumns(
        {
            "YEARMONTH": month,
            "VEHICLE_SALE_PRICE_AMT": parse_signed_decimal("VEHICLE_SALE_PRICE"),
            "TOTAL_GROSS_PROFIT_AMT": parse_signed_decimal("TOTAL_GROSS_PROFIT"),
        }
    )


def vehicle_gross_by_model_month(spark: SparkSession, root: str) -> DataFrame:
    deals = accepted_deal_amounts(sales_status(Tables(spark, root)))
    return deals.groupBy("MAKE", "MODEL", "YEARMONTH").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("VEHICLE_SALE_PRICE_AMT").cast("decimal(28,2)").alias("sale_value"),
        F.sum("TOTAL_GROSS_PROFIT_AMT").cast("decimal(28,2)").alias("gross_profit"),
    )


def salesperson_deal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted deals and sale value per salesperson and purchase month."""
    status = sales_status(Tables(spark, root))
    tx = build_sales_transactions(status).filter(F.col("EMP_TYPE") == "P")
    deals = accepted_deal_amounts(status).select(*DEAL_KEY, "YEARMONTH", "VEHICLE_SALE_PRICE_AMT")
    per_deal = add_deal_columns(tx.select("DLR_CODE", "DEAL_NUMBER", "VIN", "EMP_ID").distinct(), deals)
    return per_deal.groupBy("DLR_CODE", "EMP_ID", "YEARMONTH").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("VEHICLE_SALE_PRICE_AMT").cast("decimal(28,2)").alias("sale_value"),
    )


def sales_transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """New sales transactions merged into the stored sales target: each re-sent deal keeps only its newest rows."""
    from dealerflow.plans.invoice import upsert_lines

    t = Tables(spark, root)
    status = sales_status(t)
    deals = accepted_latest_deals(status).select(*DEAL_KEY, "PURCHASE_ORDER_DATE")
    incoming = add_deal_columns(build_sales_transactions(status).select(*DEAL_KEY, "EMP_ID", "EMP_TYPE", "EMP_NAME"), deals)
    merged = upsert_lines(t.sales_history, incoming, DEAL_KEY)
    return merged.select(
        *DEAL_KEY, "PURCHASE_ORDER_DATE", "EMP_ID", "EMP_TYPE", "EMP_NAME", "CREATED_BY", "CREATED_DATE",
        "UPDATED_BY", "UPDATED_DATE", "DELETED_DATE",
    )
