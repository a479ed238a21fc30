"""Declared schemas for the dealer feeds, master tables and stored targets.

Every table is read with an explicit ``StructType``: feeds are all text exactly as
dealer systems deliver them, plus three delivery columns (``src_file``,
``src_line``, ``file_ts``).  Declaring the schema keeps the read independent of
whatever the files claim and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DELIVERY_COLUMNS = ("src_file", "src_line", "file_ts")
ARRIVAL_ORDER = ("file_ts", "src_file", "src_line")

AUDIT_COLUMNS = ("CREATED_BY", "CREATED_DATE", "UPDATED_BY", "UPDATED_DATE", "DELETED_BY", "DELETED_DATE")

# Feed layouts, in delivery order.
VEHICLE_SALES_COLUMNS = (
    "DLR_CODE", "CONTRACT_TYPE", "SALE_TYPE", "PURCHASE_ORDER_DATE", "CONTRACT_DATE",
    "DELIVERY_DATE", "REVERSAL_DATE", "INVENTORY_DATE", "DEAL_NUMBER", "DEAL_STATUS",
    "DEAL_STATUS_DATE", "VIN", "TYPE_CODE", "MAKE", "MODEL", "MODEL_YEAR", "TRIM_LEVEL",
    "EXT_COLOR_DESC", "BODY_DESC", "BODY_DOOR_CNT", "TRANSMISSION_DESC", "ENGINE_DESC",
    "SVF_FEATURE_DESC", "MODEL_CODE", "STOCK_NUMBER", "INVOICE_PRICE", "COST", "LIST_PRICE",
    "VEHICLE_SALE_PRICE", "TOTAL_TAXES", "TOTAL_GROSS_PROFIT", "FRONTEND_GROSS_PROFIT",
    "BACKEND_GROSS_PROFIT", "COMMENTS", "DELIVERY_ODOMETER", "TOTAL_FINANCE_AMOUNT",
    "FINANCE_APR", "CONTRACT_TERM", "MONTHLY_PAYMENT", "BUYER_ID", "BUYER_FIRST_NAME",
    "BUYER_LAST_NAME", "BUYER_FULL_NAME", "BUYER_BIRTH_DATE", "BUYER_HOME_ADDR",
    "BUYER_ADDR_CITY", "BUYER_ADDR_REGION", "BUYER_ADDR_POSTAL_CODE", "BUYER_HOME_PHONE_NUM",
    "BUYER_EMAIL_ADDRESS", "SALES_MGR_ID", "SALES_MGR_FIRST_NAME", "SALES_MGR_LAST_NAME",
    "SALES_MGR_FULL_NAME", "FI_MGR_ID", "FI_MGR_FIRST_NAME", "FI_MGR_LAST_NAME",
    "FI_MGR_FULL_NAME", "SALES_PEOPLE", "TRADE_VEHICLES", "SER_CONT_COST", "SER_CONT_PROVIDER",
)

INVOICE_COLUMNS = (
    "DLR_CODE", "INV_NUMBER", "INV_OPEN_DATE", "INV_CLOSE_DATE", "TRANS_TYPE",
    "INV_RET_WHOLE_FLAG", "INV_PAYMENT_CODE", "INV_REPAIR_ORDER_NUM", "INV_TOTAL_COST",
    "INV_TOTAL_PRICE", "INV_TOTAL_TAX", "INV_TOTAL_MISC", "CUST_NUMBER", "BILL_NUMBER",
    "BILL_FIRST_NAME", "BILL_LAST_NAME", "BILL_FULL_NAME", "BILL_COMPANY_NAME", "BILL_ADDRESS",
    "BILL_CITY", "BILL_STATE", "BILL_POSTAL_CODE", "BILL_BUS_PHONE", "BILL_EMAIL",
    "BILL_BUS_PERSON_FLAG", "SHIP_FULL_NAME", "SHIP_CITY", "SHIP_POSTAL_CODE", "ITM_LINE_NUM",
    "ITM_PART_NUMBER", "ITM_PART_NUMBER_DMS", "ITM_MANUFACTURER_DMS", "ITM_PART_DESC",
    "ITM_EMP_ID", "ITM_QTY", "ITM_CORE_QTY", "ITM_UNIT_COST", "ITM_UNIT_PRICE",
    "ITM_UNIT_CORE_COST", "ITM_UNIT_CORE_PRICE", "ITM_NET_COST", "ITM_NET_PRICE",
    "ITM_OEM_SALE_FLAG",
)

REPAIR_ORDER_COLUMNS = (
    "DEALER_CODE", "RO_NUMBER", "RO_CLOSE_DATE", "RO_OPEN_DATE", "CUST_CONTACT_ID",
    "CUST_FIRST_NAME", "CUST_LAST_NAME", "CUST_FULL_NAME", "CUST_BUS_PERSON_FLAG",
    "CUST_STREET_ADDR", "CUST_CITY", "CUST_STATE", "CUST_POSTAL_CODE", "CUST_HOME_PHONE_NUM",
    "CUST_PERS_EMAIL_ADDRESS", "RO_ODOMETER_IN", "RO_DEPARTMENT", "RO_PAYMENT_METHODS",
    "TOTAL_CUST_PARTS_PRICE", "TOTAL_CUST_LABOR_PRICE", "TOTAL_REPAIR_ORDER_PRICE",
    "TOTAL_REPAIR_ORDER_COST", "TOTAL_CUST_PRICE", "TOTAL_INTL_PRICE", "TOTAL_WARR_PRICE",
    "VEH_VIN", "VEH_MAKE", "VEH_MODEL", "VEH_MODEL_YEAR", "RO_ADVISOR_CONTACT_ID",
    "RO_ADVISOR_FULL_NAME", "OPERATIONS_CLOB",
)

INVENTORY_COLUMNS = (
    "DLR_CODE", "DLI_PART_NUMBER", "DLI_PART_DESC", "DLI_QTY_ONHAND", "DLI_QTY_ON_ORDER",
    "DLI_UNIT_COST", "DLI_BIN_LOCATION", "DLI_LAST_SALE_DATE", "DLI_SNAPSHOT_DATE",
)

PARTS_PURCHASE_COLUMNS = (
    "DLR_CODE", "DPR_PERIOD", "DPR_MATERIAL_GRP5", "DPR_PURCHASE_QTY", "DPR_PURCHASE_AMOUNT",
    "DPR_WARRANTY_QTY", "DPR_WARRANTY_AMOUNT", "DPR_AUDI_WARRANTY_QTY",
    "DPR_AUDI_WARRANTY_AMOUNT", "DPR_RETURN_QTY", "DPR_RETURN_AMOUNT",
)

FEED_COLUMNS = {
    "vehicle_sales_feed": VEHICLE_SALES_COLUMNS,
    "invoice_feed": INVOICE_COLUMNS,
    "repair_order_feed": REPAIR_ORDER_COLUMNS,
    "inventory_feed": INVENTORY_COLUMNS,
    "parts_purchase_feed": PARTS_PURCHASE_COLUMNS,
}

MONEY = T.DecimalType(18, 2)


def _strings(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def _feed_schema(names) -> T.StructType:
    return T.StructType(
        _strings(names)
        + [
            T.StructField("src_file", T.StringType(), True),
            T.StructField("src_line", T.LongType(), True),
            T.StructField("file_ts", T.TimestampType(), True),
        ]
    )


def _audit_fields() -> list[T.StructField]:
    return [
        T.StructField("CREATED_BY", T.StringType(), True),
        T.StructField("CREATED_DATE", T.LongType(), True),
        T.StructField("UPDATED_BY", T.StringType(), True),
        T.StructField("UPDATED_DATE", T.LongType(), True),
        T.StructField("DELETED_BY", T.StringType(), True),
        T.StructField("DELETED_DATE", T.LongType(), True),
    ]


DEALER_MASTER_SCHEMA = T.StructType(
    _strings(["DLR_CODE", "DLR_NAME", "RGN_CODE", "AREA_CODE", "OEM_CODE", "DLR_ACTUAL_STATUS_CODE"])
    + [T.StructField("DLR_EXPRESS_SCHEDULED_DATE", T.LongType(), True)]
    + _strings(["DLR_EXPRESS_DLR_FLAG", "DUAL_DLR_CODE", "DIVISION_BRAND"])
)

PART_MASTER_SCHEMA = T.StructType(
    _strings(["PART_NUMBER", "PART_DESCRIPTION", "PART_INTG", "PCAT_CODE", "PART_SPG"])
)

PART_CATEGORY_SCHEMA = T.StructType(
    _strings(["PCAT_CODE", "PCAT_DESC", "PCAT_MINOR_TACT_SEGMENT", "PCAT_MAJOR_TACT_SEGMENT",
              "PCAT_PRODUCT_GROUP"])
)

SALES_HISTORY_SCHEMA = T.StructType(
    _strings(["DLR_CODE", "DEAL_NUMBER", "VIN"])
    + [T.StructField("PURCHASE_ORDER_DATE", T.LongType(), True)]
    + _strings(["DEAL_STATUS", "MAKE"])
    + [T.StructField("VEHICLE_SALE_PRICE", MONEY, True)]
    + _strings(["EMP_ID", "EMP_TYPE", "EMP_NAME"])
    + _audit_fields()
)

INVOICE_HISTORY_SCHEMA = T.StructType(
    _strings(["DLR_CODE", "INV_NUMBER"])
    + [T.StructField("INV_CLOSE_DATE", T.LongType(), True)]
    + _strings(["ITM_PART_NUMBER", "TRANS_TYPE"])
    + [
        T.StructField("ITM_LINE_NUM", T.IntegerType(), True),
        T.StructField("ITM_QTY", T.DoubleType(), True),
        T.StructField("ITM_NET_PRICE", MONEY, True),
        T.StructField("INV_TOTAL_PRICE", MONEY, True),
        T.StructField("YEAR", T.IntegerType(), True),
        T.StructField("YEARMONTH", T.StringType(), True),
        T.StructField("YEARQTR", T.IntegerType(), True),
    ]
    + _audit_fields()
)

RO_HISTORY_SCHEMA = T.StructType(
    _strings(["DEALER_CODE", "RO_NUMBER"])
    + [
        T.StructField("RO_CLOSE_DATE", T.LongType(), True),
        T.StructField("TOTAL_REPAIR_ORDER_PRICE", MONEY, True),
    ]
    + _audit_fields()
)

#: Columns of the dealer master that status rows store with their dealer code.
DEALER_ATTRIBUTES = ("DLR_NAME", "RGN_CODE", "AREA_CODE", "OEM_CODE", "DLR_ACTUAL_STATUS_CODE")

STORED_STATUS_SCHEMA = T.StructType(
    _strings(["run_id", "feed", "src_file"])
    + [T.StructField("src_line", T.LongType(), True)]
    + _strings(["DLR_CODE", *DEALER_ATTRIBUTES, "prc"])
    + [
        T.StructField("rule_ids", T.ArrayType(T.StringType()), True),
        T.StructField("UPDATED_BY", T.StringType(), True),
        T.StructField("UPDATED_DATE", T.LongType(), True),
    ]
)

DELIVERY_LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), True), T.StructField("src_line", T.LongType(), True),
    T.StructField("file_ts", T.TimestampType(), True), T.StructField("line", T.StringType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    **{name: _feed_schema(cols) for name, cols in FEED_COLUMNS.items()},
    "dealer_master": DEALER_MASTER_SCHEMA,
    "part_master": PART_MASTER_SCHEMA,
    "part_category": PART_CATEGORY_SCHEMA,
    "sales_history": SALES_HISTORY_SCHEMA,
    "invoice_history": INVOICE_HISTORY_SCHEMA,
    "ro_history": RO_HISTORY_SCHEMA,
    "stored_status": STORED_STATUS_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder, each read with its declared schema.

    Tables in ``given`` take the place of those of the folder.
    """

    def __init__(self, spark: SparkSession, root: str, given: Mapping[str, DataFrame] | None = None):
        from dealerflow.session import configure

        self.spark = configure(spark)
        self.root = root
        self.given = given or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
