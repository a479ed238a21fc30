"""One profile for each customer identity, over vehicle sales, service and parts.

Every feed is first summed up per customer record, which Spark combines before shuffling; only one row for each record then
meets the identity clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.functions.parse import parse_signed_decimal
from dealerflow.functions.text import clean
from dealerflow.operators.order import arrival, latest_per_key
from dealerflow.plans.identity import customer_identity_clusters
from dealerflow.plans.invoice import MATCH_KEY, invoice_verdict_table
from dealerflow.plans.service import RO_KEY, verdict_table
from dealerflow.plans.vehicle_sales import DEAL_KEY, sales_status
from dealerflow.sources.tables import ARRIVAL_ORDER, Tables

KINDS = {"deals": "vehicle_spend", "repair_orders": "service_spend", "invoice_lines": "parts_spend"}


def record_id(prefix: str, *columns: str) -> Column:
    """The id of a row's customer record; null when a part of it is missing."""
    return F.concat(F.lit(prefix), *[part for c in columns for part in (F.lit(":"), clean(c))])


def business(status: DataFrame, kind: str, record: Column, keys: Sequence[str], amount: Column, date: str) -> DataFrame:
    """Number, amount and latest date of each record's accepted rows; of rows with equal ``keys``, only the last arrived counts."""
    slim = status.filter("prc = 'SUCCESS'").select(
        *keys, *ARRIVAL_ORDER, record.alias("record_id"), F.coalesce(amount, F.lit(0)).cast("decimal(18,2)").alias("amount"), F.col(date).alias("activity"))
    return latest_per_key(slim, keys).filter("record_id is not null").groupBy("record_id").agg(
        F.lit(kind).alias("kind"), F.count("*").alias("n"), F.sum("amount").alias("spend"), F.max("activity").alias("activity"))


def last_names(feed: DataFrame, record: Column, name: str) -> DataFrame:
    """(``record_id``, ``named``) with arrival and name of the record's last row that has a name; of rows tied on arrival, the smallest name."""
    rows = feed.select(record.alias("record_id"), arrival().alias("at"), clean(name).alias("name")).filter("record_id is not null and name is not null")
    return rows.groupBy("record_id", "at").agg(F.min("name").alias("name")).groupBy("record_id").agg(F.max(F.struct("at", "name")).alias("named"))


def build_profiles(clusters: DataFrame, done: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each ``cluster_id`` of ``clusters`` (``record_id``, ``cluster_id``), from the records' ``business`` and ``last_names``."""
    facts = done.withColumn("named", F.lit(None).cast(names.schema["named"].dataType)).unionByName(names, allowMissingColumns=True)
    rows = clusters.select("record_id", "cluster_id").join(facts, "record_id", "left")
    none = F.lit(0).cast("decimal(28,2)")
    sums = {}
    for kind, spend in KINDS.items():
        own = F.col("kind") == kind
        sums[kind] = F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).cast("long")
        sums[spend] = F.coalesce(F.sum(F.when(own, F.col("spend"))).cast("decimal(28,2)"), none)
    # Equal arrivals of different records need the smallest name, so names are first combined by arrival.
    by_arrival = rows.groupBy("cluster_id", "named.at").agg(
        F.min("named.name").alias("name"), F.max("activity").alias("activity"), *[v.alias(k) for k, v in sums.items()])
    last = F.max(F.when(F.col("name").isNotNull(), F.struct("at", "name")))
    return by_arrival.groupBy("cluster_id").agg(
        last["name"].alias("full_name"), *[F.sum(k).alias(k) for k in KINDS],
        *[F.sum(k).cast("decimal(28,2)").alias(k) for k in KINDS.values()], F.max("activity").alias("last_activity"))


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every customer identity with its latest name, accepted deals, repair orders and invoice lines, spend and last activity."""
    t = Tables(spark, root)
    buyer, contact, account = record_id("VS", "BUYER_ID"), record_id("RO", "CUST_CONTACT_ID"), record_id("INV", "DLR_CODE", "CUST_NUMBER")
    done = [
        business(sales_status(t), "deals", buyer, DEAL_KEY, parse_signed_decimal("VEHICLE_SALE_PRICE"), "PURCHASE_ORDER_DATE"),
        business(verdict_table(t), "repair_orders", contact, RO_KEY, F.col("TOTAL_REPAIR_ORDER_PRICE"), "RO_CLOSE_DATE"),
        business(invoice_verdict_table(t), "invoice_lines", account, MATCH_KEY, F.col("ITM_NET_PRICE"), "INV_CLOSE_DATE"),
    ]
    names = [
        last_names(t.vehicle_sales_feed, buyer, "BUYER_FULL_NAME"), last_names(t.repair_order_feed, contact, "CUST_FULL_NAME"),
        last_names(t.invoice_feed, account, "BILL_FULL_NAME"),
    ]
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    return build_profiles(cut(customer_identity_clusters(spark, root)), union(done), union(names))
