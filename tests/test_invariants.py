"""Invariants of the feed jobs: rows are conserved, lookups never add rows, and results do not
depend on partitioning.  Also runs the jobs on a small copy of the tables with nulls, repeated
rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from dealerflow.plans import audits, identity, invoice, service, stock, vehicle_sales
from dealerflow.sources.tables import Tables

from .conftest import data

STATUS = {
    "vehicle_sales_feed": vehicle_sales.vehicle_sales_status,
    "invoice_feed": invoice.invoice_verdicts,
    "repair_order_feed": service.service_ro_verdicts,
    "inventory_feed": stock.inventory_status,
    "parts_purchase_feed": stock.parts_purchase_status,
}


@pytest.mark.parametrize("feed", sorted(STATUS))
def test_one_status_row_per_source_row(spark, feed):
    root = data("sf0.001")
    src = getattr(Tables(spark, root), feed).groupBy("src_file", "src_line").count()
    st = STATUS[feed](spark, root).groupBy("src_file", "src_line").count()
    assert src.exceptAll(st).count() == 0 and st.exceptAll(src).count() == 0


def test_reconciliation_balances(spark):
    rows = audits.reconcile_source_status(spark, data("sf0.01")).collect()
    assert len(rows) == 5 and all(r.balanced and r.other == 0 for r in rows)


def test_fanned_out_targets_reach_every_accepted_key(spark):
    rows = audits.reconcile_target_keys(spark, data("sf0.01")).collect()
    assert all(r.missing_keys == 0 and r.extra_keys == 0 for r in rows)


def test_invoice_fact_has_one_row_per_accepted_line(spark):
    root = data("sf0.01")
    ok = invoice.invoice_verdicts(spark, root).filter(F.col("prc") == "SUCCESS").count()
    assert invoice.invoice_fact(spark, root).count() == ok


def test_rule_audit_has_no_mismatches(spark):
    rows = audits.rule_audit(spark, data("sf0.01")).collect()
    assert len(rows) == 10 and all(r.mismatched_rows == 0 for r in rows)


def test_results_do_not_depend_on_partitioning(spark):
    root = data("sf0.01")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = invoice.invoice_verdicts(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = invoice.invoice_verdicts(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


ODD_QUERIES = [
    vehicle_sales.vehicle_sales_status, vehicle_sales.sales_transactions, vehicle_sales.sales_employees,
    vehicle_sales.vehicle_features, invoice.invoice_status, invoice.invoice_fact, invoice.invoice_customers,
    service.service_status, service.ro_parts, service.ro_technicians, stock.inventory_latest_snapshot,
    stock.warranty_purchase_share, audits.column_profile, identity.dealer_dual_groups,
]


@pytest.mark.parametrize("query", ODD_QUERIES, ids=lambda f: f.__name__)
def test_jobs_run_on_odd_rows(spark, query):
    # Runs the whole job on the odd tables; a failure raises.
    query(spark, data("odd")).write.format("noop").mode("overwrite").save()


def test_copies_get_one_original_each_on_odd_rows(spark):
    marks = invoice.invoice_duplicate_marks(spark, data("odd"))
    groups = marks.groupBy("copies").agg(F.count_if(F.col("IsDuplicate") == "N").alias("n"), F.count("*").alias("rows"))
    for r in groups.collect():
        assert r.n * r.copies == r.rows


def test_rule_hits_by_month_add_up_to_dealer_feedback(spark):
    root = data("sf0.01")
    by_month = audits.rule_hits_by_delivery_month(spark, root).groupBy("feed", "rule_id").agg(
        F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))
    by_dealer = audits.rejection_reasons_by_dealer(spark, root).groupBy("feed", "rule_id").agg(
        F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))
    assert by_month.exceptAll(by_dealer).count() == 0 and by_dealer.exceptAll(by_month).count() == 0


def test_category_margins_add_up_to_accepted_lines(spark):
    root = data("sf0.01")
    margins = invoice.category_margin_by_month(spark, root).agg(
        F.sum("lines").alias("lines"), F.sum("net_price").alias("net_price")).first()
    fact = invoice.invoice_fact(spark, root).agg(F.count("*").alias("lines"), F.sum("ITM_NET_PRICE").alias("net_price")).first()
    assert margins.lines == fact.lines and margins.net_price == fact.net_price


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data("sf0.001")
    prev = spark.conf.get("spark.sql.session.timeZone")
    queries = [invoice.invoice_calendar_columns, audits.late_row_report, service.service_ro_verdicts]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        far = [sorted(map(str, q(spark, root).collect())) for q in queries]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [sorted(map(str, q(spark, root).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert far == utc


def test_an_empty_feed_still_has_a_row_for_each_column(spark):
    import tempfile

    from dealerflow.plans import audits
    from dealerflow.sources.tables import INVOICE_COLUMNS, SCHEMAS

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMAS["invoice_feed"]).write.parquet(f"{root}/invoice_feed.parquet")
    profile = {tuple(r)[1:] for r in audits.column_profile(spark, root).collect()}
    assert profile == {(0, 0, 0, 0, None, None)} and audits.column_profile(spark, root).count() == len(INVOICE_COLUMNS) + 1
    assert sorted(tuple(r) for r in audits.flag_domain_audit(spark, root).collect()) == [(c, 0, 0, 0) for c in sorted(audits.FLAG_DOMAINS)]
