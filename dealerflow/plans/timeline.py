"""The life of every vehicle: sales, trade-ins and services in date order, with its odometer.

One placeholder VIN may stand in for very many vehicles.  Each day of a VIN is therefore summed up first; what earlier days
add to a row then comes from a window over days, of which a VIN has only so many, and rows are ordered within their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.functions.parse import MDY, parse_date_millis
from dealerflow.functions.text import clean, field, split_items
from dealerflow.operators.order import latest_per_key
from dealerflow.plans.service import RO_KEY, verdict_table
from dealerflow.plans.vehicle_sales import accepted_latest_deals, sales_status
from dealerflow.sources.tables import Tables


def vehicle_events(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Events of accepted ``deals`` and repair ``orders``: ``VIN``, ``event``, ``event_date``, ``dealer_code``, ``ref``, ``odometer``.

    A deal is a ``SALE`` and, for each distinct vehicle traded in, a ``TRADE``; an order is a ``SERVICE``.  Events without VIN or
    valid date are left out.  Odometer readings that aren't all digits are null.
    """
    reading = lambda c: F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("bigint"))
    traded = F.array_distinct(F.transform(split_items("TRADE_VEHICLES", "|"), lambda item: clean(field(F.split(item, "~"), 0))))
    none = F.lit(None).cast("bigint")
    events = F.concat(
        F.array(F.struct(F.col("VIN").alias("VIN"), F.lit("SALE").alias("event"), reading("DELIVERY_ODOMETER").alias("odometer"))),
        F.coalesce(F.transform(traded, lambda vin: F.struct(vin.alias("VIN"), F.lit("TRADE").alias("event"), none.alias("odometer"))), F.array()),
    )
    sold = deals.select(parse_date_millis("DELIVERY_DATE", MDY).alias("event_date"), F.col("DLR_CODE").alias("dealer_code"),
                        F.col("DEAL_NUMBER").alias("ref"), F.inline(events))
    serviced = orders.select(F.col("RO_CLOSE_DATE").alias("event_date"), F.col("DEALER_CODE").alias("dealer_code"), F.col("RO_NUMBER").alias("ref"),
                             F.col("VEH_VIN").alias("VIN"), F.lit("SERVICE").alias("event"), reading("RO_ODOMETER_IN").alias("odometer"))
    return sold.unionByName(serviced).filter("VIN is not null and event_date is not null")


def timeline(events: DataFrame) -> DataFrame:
    """``events`` numbered by ``seq`` within their VIN, with ``max_before``, the greatest reading of earlier dates, and ``rollback``.

    Events are ordered by date, event, dealer and reference, nulls last.  ``rollback`` is null where a reading is missing.
    """
    day = ["VIN", "event_date"]
    earlier = Window.partitionBy("VIN").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*day).agg(F.count("*").alias("n"), F.max("odometer").alias("most")).select(
        *day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.max("most").over(earlier).alias("max_before"))
    in_day = Window.partitionBy(*day).orderBy("event", F.asc_nulls_last("dealer_code"), F.asc_nulls_last("ref"))
    return events.join(days, day).select(
        "VIN", (F.col("before") + F.row_number().over(in_day)).cast("int").alias("seq"), "event", "event_date", "dealer_code", "ref", "odometer",
        "max_before", (F.col("odometer") < F.col("max_before")).alias("rollback"))


def vehicle_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's sales, trade-ins and services in date order, from accepted deals and repair orders."""
    t = Tables(spark, root)
    orders = latest_per_key(verdict_table(t).filter(F.col("prc") == "SUCCESS"), RO_KEY)
    return timeline(cut(vehicle_events(accepted_latest_deals(sales_status(t)), orders)))
