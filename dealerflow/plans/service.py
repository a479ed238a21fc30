"""Service repair-order feed: verdicts, packed operations, order flags and the service targets.

A repair order (RO) carries its operations packed in ``OPERATIONS_CLOB``:
``|`` between operations, ``~`` between operation fields, and in fields 18 and 19
the technicians and parts, ``^`` between items and ``;`` between item fields.
The operations are parsed into an array of structs inside the row, so order-level
flags and rules use ``exists``/``transform`` with no shuffle; only the parts and
technicians targets explode the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.parse import DMY, millis_to_date, parse_date_millis, parse_decimal, parse_double, year_month
from dealerflow.functions.text import clean, field, split_items
from dealerflow.operators.columns import apply_schema
from dealerflow.operators.lookup import dealer_names, dealer_rows, lookup, match_earlier
from dealerflow.operators.order import latest_per_key, pick_per_key
from dealerflow.operators.rules import NOTE, SET, Rule, apply_rules
from dealerflow.plans.common import cleaned_feed, latest_live_value
from dealerflow.plans.invoice import part_attributes, upsert_lines
from dealerflow.sources.tables import ARRIVAL_ORDER, Tables

RO_KEY = ["DEALER_CODE", "RO_NUMBER"]
RO_AMOUNTS = [
    "TOTAL_CUST_PARTS_PRICE", "TOTAL_CUST_LABOR_PRICE", "TOTAL_REPAIR_ORDER_PRICE", "TOTAL_REPAIR_ORDER_COST",
    "TOTAL_CUST_PRICE", "TOTAL_INTL_PRICE", "TOTAL_WARR_PRICE",
]

# Operation fields by position (0-17); 18 lists technicians and 19 parts.
OPERATION_FIELDS = (
    "SOPR_OP_CODE", "SOPR_OP_DESCRIPTION", "SOPR_PAYMENT_TYPE", "SOPR_OPERATION_CATEGORIES", "SOPR_LABOR_PRICE",
    "SOPR_PARTS_PRICE", "SOPR_BILLED_LABOR_HRS", "SOPR_ACTUAL_LABOR_HRS", "SOPR_LINE_NUM", "SOPR_LABOR_COST",
    "SOPR_PARTS_COST", "SOPR_MISC_PRICE", "SOPR_COMPLAINT", "SOPR_CAUSE", "SOPR_CORRECTION", "SOPR_LABOR_TYPE",
    "SOPR_SKILL_LEVEL", "SOPR_CLOSE_DATE",
)
OP_DECIMALS = {"SOPR_LABOR_PRICE", "SOPR_PARTS_PRICE", "SOPR_LABOR_COST", "SOPR_PARTS_COST", "SOPR_MISC_PRICE"}
OP_DOUBLES = {"SOPR_BILLED_LABOR_HRS", "SOPR_ACTUAL_LABOR_HRS"}

# Order-level rejection rules that decide a repair order's verdict.
RO_VERDICT_RULES = (
    Rule("RS01", "DLR_NAME IS NULL", "Dealer not found in dealer master."),
    Rule("RS02", "RO_NUMBER IS NULL", "RO NUMBER is Null."),
    Rule("RS03", "RO_CLOSE_DATE IS NULL", "RO Close Date is null."),
    Rule("RS04", "RO_CLOSE_DATE < 1356998400000", "RO Close Date is less than 01-JAN-2013."),
    Rule("RS05", "RO_CLOSE_DATE > CI_RO_CLOSE_DATE", "RO close date is greater than current RO close date."),
    Rule("RS06", "RO_OPEN_DATE IS NULL", "RO Open Date is null."),
    Rule("RS07", "RO_CLOSE_DATE < RO_OPEN_DATE", "RO close date is less than RO open date."),
    Rule("RS08", "TOTAL_REPAIR_ORDER_PRICE >= 100000", "Total Repair Order Price is grater than 100000."),
    Rule("RS09", "TOTAL_REPAIR_ORDER_COST >= 100000", "Total Repair Order Cost is grater than 100000."),
    Rule("RS10", "VEH_VIN IS NULL", "VEH VIN is null."),
    Rule("RS11", "length(VEH_VIN) <> 17", "Length of SRO VEH VIN is not equal to 17."),
    Rule("RS12", "OPERATIONS_CLOB IS NULL", "Operations clob is null."),
    Rule("RS20", "VEH_MAKE <> 'VOLKSWAGEN' AND VEH_VIN IS NULL", "Repair Order is not related to VW Service Vehicle"),
)

# Operation properties, as SQL over one operation ``o`` and its order's columns.
CUSTPAY_OP = "o.SOPR_PAYMENT_TYPE = 'C' AND TOTAL_CUST_PRICE > 0"
INTERNAL_OP = ("o.SOPR_PAYMENT_TYPE = 'I' AND TOTAL_INTL_PRICE <> 0 AND o.SOPR_OP_CODE IS NOT NULL "
               "AND o.SOPR_OP_DESCRIPTION IS NOT NULL AND o.SOPR_PARTS_PRICE <> 0")
WARRANTY_OP = "o.SOPR_PAYMENT_TYPE = 'W' AND TOTAL_WARR_PRICE > 0"
MAINTENANCE_OP = "contains(o.SOPR_OPERATION_CATEGORIES, 'MAINTENANCE')"
EXPRESS_OP = ("DLR_EXPRESS_DLR_FLAG = 'Y' AND DLR_EXPRESS_SCHEDULED_DATE <= RO_CLOSE_DATE "
              "AND contains(o.SOPR_OP_CODE, 'SXINSP')")
ZERO_VALUE_OP = "o.SOPR_LABOR_PRICE + o.SOPR_PARTS_PRICE <= 0"
UNBILLED_OP = "coalesce(o.SOPR_BILLED_LABOR_HRS, 0) = 0 AND o.SOPR_ACTUAL_LABOR_HRS > 0 AND o.SOPR_LABOR_PRICE > 0"


def _any_op(pred: str) -> str:
    return f"exists(OPS, o -> {pred})"


# The whole service catalog: order rules plus the operation rules, which fire when any operation meets them.
SERVICE_RULES = (
    *RO_VERDICT_RULES[:12],
    Rule("RS13", _any_op(CUSTPAY_OP), "Custpay flag set to Y rule 1.", NOTE),
    Rule("RS14", _any_op(INTERNAL_OP), "Internal flag set to Y rule 2.", NOTE),
    Rule("RS15", _any_op(WARRANTY_OP), "Warranty flag set to Y rule 3.", NOTE),
    Rule("RS16", _any_op(MAINTENANCE_OP), "OPERATION_CATEGORY set to M.", NOTE),
    Rule("RS17", _any_op(EXPRESS_OP), "RO_CLASS_TYPE set to EXP.", SET, "RO_CLASS_TYPE", "'EXP'"),
    Rule("RS18", _any_op(ZERO_VALUE_OP), "VALID_OPERATION_FLAG set to 0.", NOTE),
    Rule("RS19", _any_op(UNBILLED_OP), "SOPR_BILLED_LABOR_HRS null or 0 hence set to SOPR_ACTUAL_LABOR_HRS.", NOTE),
    RO_VERDICT_RULES[12],
)

VERDICT_COLUMNS = [
    "src_file", "src_line", "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE", "RO_OPEN_DATE", "CI_RO_CLOSE_DATE", "prc",
    "rule_ids",
]

# Declared schemas of the service targets, in column order.
_ORDER_KEYS = {"DEALER_CODE": "string", "RO_NUMBER": "string", "src_file": "string", "src_line": "long", "op_seq": "integer"}
_ORDER_FLAGS = {"RO_WARRANTY_FLAG": "string", "RO_INTERNAL_FLAG": "string", "RO_CUSTPAY_FLAG": "string"}


def _declared(types: dict[str, str]) -> T.StructType:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


# Fields of a packed part and technician, in their order.
PART_FIELDS = {
    "SOPT_PART_NUMBER": "string", "SOPT_PART_DESC": "string", "SOPT_QTY": "double", "SOPT_UNIT_COST": "decimal(18,2)",
    "SOPT_UNIT_PRICE": "decimal(18,2)", "SOPT_EXT_PRICE": "decimal(18,2)", "SOPT_PAYMENT_TYPE": "string", "SOPT_CORE_FLAG": "string",
    "SOPT_MANUFACTURER": "string", "SOPT_LINE_NUM": "string",
}
TECHNICIAN_FIELDS = {
    "SOT_TECH_ID": "string", "SOT_FIRST_NAME": "string", "SOT_LAST_NAME": "string", "SOT_FULL_NAME": "string", "SOT_BILLED_HRS": "double",
    "SOT_ACTUAL_HRS": "double", "SOT_LABOR_RATE": "decimal(18,2)", "SOT_SKILL_CODE": "string",
}
_CATALOG = dict.fromkeys(("PCAT_CODE", "PCAT_DESC", "PART_DESCRIPTION", "PART_INTG", "PART_SPG"), "string")
_OPERATION_FLAGS = {"WARRANTY_FLAG": WARRANTY_OP, "INTERNAL_FLAG": INTERNAL_OP, "CUSTPAY_FLAG": CUSTPAY_OP}
_FLAGS = {**dict.fromkeys(_OPERATION_FLAGS, "string"), **_ORDER_FLAGS}

PARTS_SCHEMA = _declared({**_ORDER_KEYS, "part_seq": "integer", **PART_FIELDS, **_CATALOG, **_FLAGS})
TECH_SCHEMA = _declared({**_ORDER_KEYS, "tech_seq": "integer", **TECHNICIAN_FIELDS, **_FLAGS})
VIN_MASTER_SCHEMA = _declared({
    "VEH_VIN": "string", "VEH_MAKE": "string", "VEH_MODEL": "string", "VEH_MODEL_YEAR": "string",
    "DEALER_CODE": "string", "RO_NUMBER": "string", "RO_CLOSE_DATE": "long", "ro_count": "long",
})


# ---------------------------------------------------------------------------
# Operations


def _op_value(parts: Column, i: int, name: str) -> Column:
    v = clean(field(parts, i))
    if name in OP_DECIMALS:
        return parse_decimal(v)
    if name in OP_DOUBLES:
        return parse_double(v)
    return v


def parse_operations(clob: Column) -> Column:
    """Packed operations as an array of structs (``op_seq`` 1-based); null for a null or blank clob.

    Technician and part lists stay packed as ``SOT_LIST`` and ``SOPT_LIST``.
    """

    def op(item, i):
        parts = F.split(item, "~")
        return F.struct(
            (i + 1).cast("int").alias("op_seq"),
            *[_op_value(parts, j, n).alias(n) for j, n in enumerate(OPERATION_FIELDS)],
            field(parts, 18).alias("SOT_LIST"),
            field(parts, 19).alias("SOPT_LIST"),
        )

    present = F.length(F.trim(clob)) > 0
    return F.when(present, F.transform(split_items(clob, "|"), op))


def typed_orders(feed: DataFrame) -> DataFrame:
    """Cleaned repair orders with dates as epoch ms, totals as decimals and parsed operations ``OPS``."""
    cleaned = cleaned_feed(feed, "repair_order_feed")
    clob = F.col("OPERATIONS_CLOB")
    return cleaned.withColumns(
        {
            "OPS": parse_operations(clob),
            "RO_CLOSE_DATE": parse_date_millis("RO_CLOSE_DATE", DMY),
            "RO_OPEN_DATE": parse_date_millis("RO_OPEN_DATE", DMY),
            **{c: parse_decimal(c) for c in RO_AMOUNTS},
            "FILE_TIMESTAMP": F.unix_millis(F.col("file_ts")),
            "OPERATIONS_CLOB_IS_NULL": F.when(clob.isNull(), F.lit("Y")).otherwise(F.lit("N")),
        }
    )


def with_ro_flags(orders: DataFrame) -> DataFrame:
    """Order-level customer-pay, internal and warranty flags: 'Y' when any operation has the property."""
    def flag(pred):
        return F.when(F.coalesce(F.expr(f"exists(OPS, o -> {pred})"), F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))

    return orders.withColumns(
        {
            "RO_CUSTPAY_FLAG": flag(CUSTPAY_OP),
            "RO_INTERNAL_FLAG": flag(INTERNAL_OP),
            "RO_WARRANTY_FLAG": flag(WARRANTY_OP),
            "operations": F.coalesce(F.size("OPS"), F.lit(0)).cast("int"),
        }
    )


def explode_operations(orders: DataFrame) -> DataFrame:
    """One row per operation; an order without operations keeps one row with null operation fields."""
    return orders.select("*", F.explode_outer("OPS").alias("__op")).select(
        *[c for c in orders.columns], "__op.*"
    )


def comparable_orders(ro_history: DataFrame) -> DataFrame:
    return latest_live_value(ro_history, RO_KEY, "RO_CLOSE_DATE", "CI_RO_CLOSE_DATE")


def with_comparable(orders: DataFrame, ro_history: DataFrame) -> DataFrame:
    ci = comparable_orders(ro_history).withColumn("__hit", F.lit(True))
    return (
        match_earlier(orders, ci, RO_KEY)
        .withColumns({f"CI_{k}": F.when(F.col("__hit"), F.col(k)) for k in RO_KEY})
        .drop("__hit")
    )


def validate_orders(feed: DataFrame, dealer_master: DataFrame, ro_history: DataFrame) -> DataFrame:
    """Verdict of every repair order row from the order-level rejection rules."""
    orders = typed_orders(feed)
    names = dealer_names(dealer_master, key="DEALER_CODE")
    orders = lookup(orders, names, "DEALER_CODE")
    orders = with_comparable(orders, ro_history)
    return apply_rules(orders, RO_VERDICT_RULES)


def verdict_table(t: Tables) -> DataFrame:
    return validate_orders(t.repair_order_feed, t.dealer_master, t.ro_history)


def accepted_orders(t: Tables) -> DataFrame:
    return with_ro_flags(verdict_table(t).filter(F.col("prc") == "SUCCESS"))


def _items(list_col: Column) -> Column:
    return F.when(F.length(F.trim(list_col)) > 0, split_items(list_col, "^"))


def _explode_items(orders: DataFrame, packed: str, seq: str, fields: dict[str, str]) -> DataFrame:
    """One row per item of the ``packed`` list of each operation, with its typed ``fields`` and the operation's own flags.

    An operation without items keeps one row with null fields.
    """
    parse = {"string": clean, "double": lambda c: parse_double(clean(c)), "decimal(18,2)": lambda c: parse_decimal(clean(c))}
    ops = explode_operations(orders).withColumns({
        name: F.when(F.expr(meets.replace("o.SOPR_", "SOPR_")), "Y").otherwise("N") for name, meets in _OPERATION_FLAGS.items()})
    items = ops.select("*", F.posexplode_outer(_items(F.col(packed))).alias("__pos", "__item"))
    values = F.split("__item", ";")
    return items.withColumns({
        seq: F.when(F.col("__item").isNotNull(), F.col("__pos") + 1).cast("int"),
        **{name: parse[kind](field(values, i)) for i, (name, kind) in enumerate(fields.items())},
    })


def build_ro_parts(orders: DataFrame, part_master: DataFrame, part_category: DataFrame) -> DataFrame:
    """One row per part of each operation of the given (accepted, flagged) orders, with its catalog attributes."""
    rows = _explode_items(orders, "SOPT_LIST", "part_seq", PART_FIELDS)
    attrs = part_attributes(part_master, part_category).select(F.col("PART_NUMBER").alias("SOPT_PART_NUMBER"), *_CATALOG)
    return apply_schema(lookup(rows, attrs, "SOPT_PART_NUMBER"), PARTS_SCHEMA)


def build_ro_technicians(orders: DataFrame) -> DataFrame:
    """One row per technician of each operation of the given (accepted, flagged) orders."""
    return apply_schema(_explode_items(orders, "SOT_LIST", "tech_seq", TECHNICIAN_FIELDS), TECH_SCHEMA)


def build_vin_master(accepted: DataFrame) -> DataFrame:
    slim = accepted.filter(F.col("VEH_VIN").isNotNull()).select(
        "VEH_VIN", "VEH_MAKE", "VEH_MODEL", "VEH_MODEL_YEAR", "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE",
        *ARRIVAL_ORDER,
    )
    order = [F.col("RO_CLOSE_DATE"), *[F.col(c) for c in ARRIVAL_ORDER]]
    return apply_schema(pick_per_key(slim, ["VEH_VIN"], order, largest=True, count_as="ro_count"), VIN_MASTER_SCHEMA)


def full_service_status(feed: DataFrame, dealer_master: DataFrame, ro_history: DataFrame) -> DataFrame:
    """Every repair order through all twenty rules, one row per source row.

    ``OPERATION_RESULTS`` lists every operation with its fields and the results of the operation rules.  These rules fire when any
    operation meets them, and the order's own flags say the same: ``CUSTPAY_FLAG``, ``INTERNAL_FLAG`` and ``WARRANTY_FLAG`` are
    'Y', ``OPERATION_CATEGORY`` is 'M' and ``VALID_OPERATION_FLAG`` is 0 if they are for any operation.
    """
    orders = typed_orders(feed)
    dealers = dealer_rows(dealer_master, cleaned=False, key="DEALER_CODE").select(
        "DEALER_CODE", "DLR_EXPRESS_DLR_FLAG", "DLR_EXPRESS_SCHEDULED_DATE"
    )
    orders = lookup(orders, dealer_names(dealer_master, key="DEALER_CODE"), "DEALER_CODE")
    orders = lookup(orders, dealers, "DEALER_CODE")
    orders = with_comparable(orders, ro_history)

    kept = ", ".join(f"'{n}', o.{n}" for n in ("op_seq", *OPERATION_FIELDS) if n != "SOPR_BILLED_LABOR_HRS")
    results = F.expr(
        f"transform(OPS, o -> named_struct({kept}, "
        f"'SOPR_BILLED_LABOR_HRS', CASE WHEN {UNBILLED_OP} THEN o.SOPR_ACTUAL_LABOR_HRS ELSE o.SOPR_BILLED_LABOR_HRS END, "
        f"'CUSTPAY_FLAG', CASE WHEN {CUSTPAY_OP} THEN 'Y' ELSE 'N' END, "
        f"'INTERNAL_FLAG', CASE WHEN {INTERNAL_OP} THEN 'Y' ELSE 'N' END, "
        f"'WARRANTY_FLAG', CASE WHEN {WARRANTY_OP} THEN 'Y' ELSE 'N' END, "
        f"'OPERATION_CATEGORY', CASE WHEN {MAINTENANCE_OP} THEN 'M' END, "
        f"'VALID_OPERATION_FLAG', CASE WHEN {ZERO_VALUE_OP} THEN 0 ELSE 1 END))"
    )
    orders = with_ro_flags(orders).withColumns({
        "OPERATION_RESULTS": results, "RO_CLASS_TYPE": F.lit(None).cast("string"),
        **{f"{kind}_FLAG": F.col(f"RO_{kind}_FLAG") for kind in ("CUSTPAY", "INTERNAL", "WARRANTY")},
    })
    status = apply_rules(orders, SERVICE_RULES)
    return status.withColumns({
        "OPERATION_CATEGORY": F.when(F.exists("OPERATION_RESULTS", lambda o: o["OPERATION_CATEGORY"] == "M"), "M"),
        "VALID_OPERATION_FLAG": F.when(F.exists("OPERATION_RESULTS", lambda o: o["VALID_OPERATION_FLAG"] == 0), 0).otherwise(1),
    }).drop("OPS")


# ---------------------------------------------------------------------------
# Queries


def service_ro_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each repair order row's verdict from the order-level rejection rules."""
    return verdict_table(Tables(spark, root)).select(*VERDICT_COLUMNS)


def service_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    st = full_service_status(t.repair_order_feed, t.dealer_master, t.ro_history)
    return st.drop("OPERATIONS_CLOB")


def ro_operations(spark: SparkSession, root: str) -> DataFrame:
    """One row per packed operation of every repair order row; orders without operations keep one row."""
    orders = typed_orders(Tables(spark, root).repair_order_feed)
    ops = explode_operations(orders)
    return ops.select(
        "src_file", "src_line", "DEALER_CODE", "RO_NUMBER", "op_seq", "SOPR_OP_CODE", "SOPR_PAYMENT_TYPE",
        "SOPR_LABOR_PRICE", "SOPR_PARTS_PRICE", "SOPR_BILLED_LABOR_HRS", "SOPR_ACTUAL_LABOR_HRS",
        "OPERATIONS_CLOB_IS_NULL",
    )


def ro_flag_rollup(spark: SparkSession, root: str) -> DataFrame:
    orders = with_ro_flags(typed_orders(Tables(spark, root).repair_order_feed))
    return orders.select(
        "src_file", "src_line", "DEALER_CODE", "RO_NUMBER", "operations", "RO_CUSTPAY_FLAG", "RO_INTERNAL_FLAG",
        "RO_WARRANTY_FLAG",
    )


def ro_parts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_ro_parts(accepted_orders(t), t.part_master, t.part_category).select(
        *_ORDER_KEYS, "part_seq", "SOPT_PART_NUMBER", "SOPT_QTY", "SOPT_EXT_PRICE", "PCAT_CODE", "PCAT_DESC", *_ORDER_FLAGS)


def ro_technicians(spark: SparkSession, root: str) -> DataFrame:
    return build_ro_technicians(accepted_orders(Tables(spark, root))).select(
        *_ORDER_KEYS, "tech_seq", "SOT_TECH_ID", "SOT_FULL_NAME", "SOT_BILLED_HRS", "SOT_ACTUAL_HRS", *_ORDER_FLAGS)


def vin_master(spark: SparkSession, root: str) -> DataFrame:
    return build_vin_master(verdict_table(Tables(spark, root)).filter(F.col("prc") == "SUCCESS"))


def comparable_ros(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keyed = t.repair_order_feed.select("src_file", "src_line", *[clean(k).alias(k) for k in RO_KEY])
    return with_comparable(keyed, t.ro_history).select(
        "src_file", "src_line", *RO_KEY, "CI_DEALER_CODE", "CI_RO_NUMBER", "CI_RO_CLOSE_DATE"
    )


def repair_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Accepted repair orders (latest per order) merged into the stored service target."""
    t = Tables(spark, root)
    ok = verdict_table(t).filter(F.col("prc") == "SUCCESS")
    latest = latest_per_key(ok.select(*RO_KEY, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE", *ARRIVAL_ORDER), RO_KEY)
    incoming = latest.select(*RO_KEY, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE")
    merged = upsert_lines(t.ro_history, incoming, RO_KEY)
    return merged.select(
        *RO_KEY, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE", "CREATED_BY", "CREATED_DATE", "UPDATED_BY",
        "UPDATED_DATE", "DELETED_DATE",
    )


def latest_accepted_orders(t: Tables) -> DataFrame:
    ok = verdict_table(t).filter(F.col("prc") == "SUCCESS")
    return with_ro_flags(latest_per_key(ok, RO_KEY))


def technician_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    orders = latest_accepted_orders(Tables(spark, root))
    ops = explode_operations(orders)
    techs = ops.select("*", F.posexplode_outer(_items(F.col("SOT_LIST"))).alias("__pos", "__tech"))
    f = F.split("__tech", ";")
    rows = techs.select(
        "DEALER_CODE", "RO_NUMBER",
        year_month(millis_to_date(F.col("RO_CLOSE_DATE"))).alias("YEARMONTH"),
        clean(field(f, 0)).alias("SOT_TECH_ID"),
        parse_double(clean(field(f, 4))).alias("SOT_BILLED_HRS"),
        parse_double(clean(field(f, 5))).alias("SOT_ACTUAL_HRS"),
    ).filter(F.col("SOT_TECH_ID").isNotNull())
    return rows.groupBy("DEALER_CODE", "SOT_TECH_ID", "YEARMONTH").agg(
        F.count_distinct("RO_NUMBER").alias("orders"),
        F.coalesce(F.sum("SOT_BILLED_HRS"), F.lit(0.0)).alias("billed_hours"),
        F.coalesce(F.sum("SOT_ACTUAL_HRS"), F.lit(0.0)).alias("actual_hours"),
    )


def service_revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    orders = latest_accepted_orders(Tables(spark, root))
    ops = explode_operations(orders).filter(F.col("op_seq").isNotNull())
    return ops.withColumn("YEARMONTH", year_month(millis_to_date(F.col("RO_CLOSE_DATE")))).groupBy(
        "DEALER_CODE", "YEARMONTH", "SOPR_PAYMENT_TYPE"
    ).agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("SOPR_LABOR_PRICE").cast("decimal(28,2)").alias("labor_price"),
        F.sum("SOPR_PARTS_PRICE").cast("decimal(28,2)").alias("parts_price"),
    )


def ro_dealer_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Dealer master attributes for every repair order, and the express-service class."""
    t = Tables(spark, root)
    feed = t.repair_order_feed
    dealers = dealer_rows(t.dealer_master, cleaned=False, key="DEALER_CODE").select(
        "DEALER_CODE", "DLR_NAME", "RGN_CODE", "AREA_CODE", "OEM_CODE", "DLR_ACTUAL_STATUS_CODE",
        "DLR_EXPRESS_DLR_FLAG", "DLR_EXPRESS_SCHEDULED_DATE",
    )
    orders = feed.select(
        "src_file", "src_line", clean("DEALER_CODE").alias("DEALER_CODE"),
        parse_date_millis("RO_CLOSE_DATE", DMY).alias("RO_CLOSE_DATE"),
        F.transform(split_items(F.col("OPERATIONS_CLOB"), "|"), lambda x: F.upper(field(F.split(x, "~"), 0))).alias("__codes"),
    )
    out = lookup(orders, dealers, "DEALER_CODE")
    express = (
        (F.col("DLR_EXPRESS_DLR_FLAG") == "Y")
        & (F.col("DLR_EXPRESS_SCHEDULED_DATE") <= F.col("RO_CLOSE_DATE"))
        & F.exists("__codes", lambda c: c.contains("SXINSP"))
    )
    return out.select(
        "src_file", "src_line", "DEALER_CODE", "DLR_NAME", "RGN_CODE", "AREA_CODE", "OEM_CODE",
        "DLR_ACTUAL_STATUS_CODE", "DLR_EXPRESS_DLR_FLAG", "DLR_EXPRESS_SCHEDULED_DATE",
        F.when(F.coalesce(express, F.lit(False)), F.lit("EXP")).alias("RO_CLASS_TYPE"),
    )


def flag_agreement(orders: DataFrame) -> DataFrame:
    """Per flag, how many ``orders`` carry it, have an operation with its property, or have just one of both.

    The operations are judged one by one, apart from the expressions that set the order flags.
    """
    props = {"CUSTPAY": CUSTPAY_OP, "INTERNAL": INTERNAL_OP, "WARRANTY": WARRANTY_OP}
    operations = orders.withColumn("__row", F.monotonically_increasing_id()).select("*", F.explode_outer("OPS").alias("o"))
    per_order = operations.groupBy("__row").agg(
        *[F.bool_or(F.col(f"RO_{name}_FLAG") == "Y").alias(f"{name}_flagged") for name in props],
        *[F.coalesce(F.bool_or(F.expr(pred)), F.lit(False)).alias(f"{name}_has") for name, pred in props.items()],
    )
    counts = [
        F.struct(
            F.lit(name).alias("flag"), F.count("*").alias("orders"), F.count_if(f"{name}_flagged").alias("flagged_orders"),
            F.count_if(f"{name}_has").alias("orders_with_flagged_ops"),
            F.count_if(F.col(f"{name}_flagged") != F.col(f"{name}_has")).alias("disagreements"),
        )
        for name in props
    ]
    return per_order.agg(F.array(*counts).alias("__a")).select(F.inline("__a"))


def rollup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per flag, orders whose order flag disagrees with the properties of their operations."""
    return flag_agreement(with_ro_flags(typed_orders(Tables(spark, root).repair_order_feed)))
