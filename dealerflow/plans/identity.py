"""Grouping of linked entities: dealers joined through dual dealer codes, and customer
records across sales, invoices and service that share a phone number or e-mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.functions.text import clean, digits_only
from dealerflow.operators.graph import component_roots, connected_components
from dealerflow.sources.tables import Tables


def dealer_dual_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of dealer codes linked by ``DUAL_DLR_CODE``."""
    dm = Tables(spark, root).dealer_master.select(clean("DLR_CODE").alias("code"), clean("DUAL_DLR_CODE").alias("dual"))
    master = dm.select(F.col("code").alias("node")).filter(F.col("node").isNotNull()).distinct()
    duals = dm.select(F.col("dual").alias("node")).filter(F.col("node").isNotNull())
    nodes = master.unionByName(duals).distinct().withColumn("label", F.col("node"))
    edges = dm.filter(F.col("code").isNotNull() & F.col("dual").isNotNull()).select(
        F.col("code").alias("src"), F.col("dual").alias("dst")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comp.join(sizes, "component")
        .join(master.withColumn("in_master", F.lit(True)), "node", "left")
        .select(
            F.col("node").alias("dealer_code"), F.col("component").alias("group_id"), "group_size",
            F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        )
    )


def _contacts(record: F.Column, phones: list[str], emails: list[str], df: DataFrame) -> DataFrame:
    items = [F.concat(F.lit("P:"), digits_only(p)) for p in phones]
    items += [F.concat(F.lit("E:"), F.lower(F.trim(e))) for e in emails]
    checks = [F.length(digits_only(p)) >= 7 for p in phones] + [F.trim(e).contains("@") for e in emails]
    values = F.array(*[F.when(ok, v) for v, ok in zip(items, checks)])
    return df.select(record.alias("record_id"), F.explode_outer(F.filter(values, lambda x: x.isNotNull())).alias("contact"))


def customer_records(t: Tables) -> DataFrame:
    """(record_id, contact) of every customer record; a record without contacts has one null contact."""
    sales = _contacts(
        F.concat(F.lit("VS:"), clean("BUYER_ID")), ["BUYER_HOME_PHONE_NUM"], ["BUYER_EMAIL_ADDRESS"],
        t.vehicle_sales_feed,
    )
    invoices = _contacts(
        F.concat(F.lit("INV:"), clean("DLR_CODE"), F.lit(":"), clean("CUST_NUMBER")), ["BILL_BUS_PHONE"],
        ["BILL_EMAIL"], t.invoice_feed,
    )
    service = _contacts(
        F.concat(F.lit("RO:"), clean("CUST_CONTACT_ID")), ["CUST_HOME_PHONE_NUM"], ["CUST_PERS_EMAIL_ADDRESS"],
        t.repair_order_feed,
    )
    return sales.unionByName(invoices).unionByName(service).filter(F.col("record_id").isNotNull()).distinct()


def record_links(recs: DataFrame) -> DataFrame:
    """(``src``, ``dst``): the records of each shared contact of ``recs`` (distinct ``record_id``, ``contact``) with the smallest of them.

    A contact of a single record links nothing, and most are of that kind.
    """
    shared = recs.filter("contact is not null").groupBy("contact").agg(
        F.min("record_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("contact", "first")
    return recs.join(shared, "contact").filter("record_id != first").select(F.col("record_id").alias("src"), F.col("first").alias("dst"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer records linked through shared contacts, grouped transitively into identities."""
    recs = cut(customer_records(Tables(spark, root)))
    roots = component_roots(record_links(recs)).withColumnRenamed("node", "record_id")
    records = cut(recs.select("record_id").distinct().join(roots, "record_id", "left").select(
        "record_id", F.coalesce("root", "record_id").alias("cluster_id")))
    sizes = records.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return records.join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")
