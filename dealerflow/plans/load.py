"""One dated load of all five feeds, end to end, restartable.

Layout under the output root ``out``:

* ``status/<feed>/run_id=<run>/``: every status row of the run (rerunning a run
  replaces only that run's directory; earlier runs stay as they are);
* ``targets/<target>/run_id=<run>/``: targets built from the run's SUCCESS rows,
  read back from the written status, so validation is not recomputed (the inventory and
  parts-purchase targets are those SUCCESS rows themselves);
* ``targets/<upsert>/run_id=<run>/``: merged targets, always written to a new
  directory and never over the one being read;
* ``export/<status>_csv/run_id=<run>/``: the sales and invoice status rows as comma-separated
  text without a header, rule ids joined with ',';
* ``manifest/run_id=<run>/output=<name>/``: one row per finished output with its
  row count.  An output is complete once its manifest row exists, so a restart
  skips finished outputs and redoes only the rest, and readers of a merged
  target pick the newest run whose manifest lists it.

``revalidate_sales_status`` re-checks a stored sales run after a patch and writes the result
as a new run, leaving the stored run unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dealerflow.functions.parse import parse_signed_decimal
from dealerflow.plans import invoice as inv
from dealerflow.plans import service as svc
from dealerflow.plans import stock
from dealerflow.plans import vehicle_sales as vs
from dealerflow.operators.order import latest_per_key
from dealerflow.plans.audits import status_csv_rows
from dealerflow.plans.common import RUN_TIME_MS, RUN_USER, add_audit
from dealerflow.sources.files import AVRO, read_history
from dealerflow.sources.tables import SCHEMAS, Tables

AUDIT_COLUMNS = {"CREATED_BY", "CREATED_DATE", "UPDATED_BY", "UPDATED_DATE", "DELETED_BY", "DELETED_DATE"}


def _path(out: str, *parts: str) -> str:
    return "/".join([out.rstrip("/"), *parts])


class LoadRun:
    """Writes one run's outputs and records each finished output in the manifest."""

    def __init__(self, spark: SparkSession, out: str, run_id: str, fmt: str = "parquet"):
        self.spark = spark
        self.out = out
        self.run_id = run_id
        self.fmt = AVRO if fmt == "avro" else fmt

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("rows long, run_id string, output string").parquet(
                _path(self.out, "manifest")
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def finished(self) -> dict[str, int]:
        m = self.manifest()
        if m is None:
            return {}
        rows = m.filter(F.col("run_id") == self.run_id).select("output", "rows").collect()
        return {r.output: r.rows for r in rows}

    def latest_run_with(self, output: str) -> str | None:
        """The newest earlier run whose manifest lists ``output``."""
        m = self.manifest()
        if m is None:
            return None
        earlier = m.filter((F.col("output") == output) & (F.col("run_id") < self.run_id))
        r = earlier.agg(F.max("run_id").alias("r")).collect()[0].r
        return r

    def write(self, kind: str, name: str, df: DataFrame, fmt: str | None = None) -> int:
        """Write one output of the run (replacing only this run's folder) and record it as finished."""
        path = _path(self.out, kind, name, f"run_id={self.run_id}")
        if fmt == "csv":
            df.write.mode("overwrite").option("header", "false").csv(path)
            rows = self.spark.read.csv(path).count()
        else:
            df.write.mode("overwrite").format(self.fmt).save(path)
            rows = self.spark.read.format(self.fmt).load(path).count()
        record = self.spark.createDataFrame([(rows,)], "rows long")
        record.write.mode("overwrite").parquet(_path(self.out, "manifest", f"run_id={self.run_id}", f"output={name}"))
        return rows

    def read(self, kind: str, name: str, run_id: str | None = None) -> DataFrame:
        return self.spark.read.format(self.fmt).load(_path(self.out, kind, name, f"run_id={run_id or self.run_id}"))


def run_daily_load(
    spark: SparkSession,
    data_root: str,
    out: str,
    run_id: str,
    run_ms: int = RUN_TIME_MS,
    user: str = RUN_USER,
    only: set[str] | None = None,
    replace: bool = False,
    feeds: Mapping[str, DataFrame] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run (or resume) one load and return ``(output, rows)`` for every finished output of the run.

    ``only`` restricts the run to some outputs (their inputs must be finished or listed too);
    a later call without it completes the rest.  A finished run is left as it is unless
    ``replace`` asks for its outputs to be built again, as for corrected input.

    Rows are validated against, and merged into, the targets that the newest earlier run left;
    the first run takes those of ``data_root``, or none where it has none.

    ``feeds`` gives feed tables to load in place of those of ``data_root``.  Status and targets are written as
    ``fmt``, ``parquet`` or ``avro``; all runs under ``out`` need the same.
    """
    t = Tables(spark, data_root, feeds)
    run = LoadRun(spark, out, run_id, fmt)
    done = {} if replace else run.finished()

    def earlier(merged: str, table: str) -> DataFrame:
        before = run.latest_run_with(merged)
        if before:
            return run.read("targets", merged, before)
        return read_history(spark, f"{data_root}/{table}.parquet", SCHEMAS[table])

    sales_history = earlier("sales_transactions_upsert", "sales_history")
    invoice_history = earlier("invoice_fact_upsert", "invoice_history")
    ro_history = earlier("repair_order_upsert", "ro_history")

    def step(kind: str, name: str, build: Callable[[], DataFrame]) -> None:
        if name not in done and (only is None or name in only):
            done[name] = run.write(kind, name, build(), fmt="csv" if kind == "export" else None)

    # Status tables: every source row, with verdicts and audit stamps.
    step("status", "vehicle_sales_status",
         lambda: add_audit(vs.validate_sales(t.vehicle_sales_feed, t.dealer_master, sales_history), user, run_ms))
    step("status", "invoice_verdicts",
         lambda: add_audit(inv.validate_invoices(t.invoice_feed, t.dealer_master, invoice_history, run_ms), user, run_ms))
    step("status", "service_ro_verdicts",
         lambda: add_audit(svc.validate_orders(t.repair_order_feed, t.dealer_master, ro_history), user, run_ms))
    step("status", "inventory_status",
         lambda: add_audit(stock.validate_inventory(t.inventory_feed, t.part_master), user, run_ms))
    step("status", "parts_purchase_status",
         lambda: add_audit(stock.validate_purchases(t.parts_purchase_feed, t.dealer_master), user, run_ms))

    if only is not None and not {"vehicle_sales_status", "invoice_verdicts", "service_ro_verdicts"} <= set(done):
        return _finished(spark, done)
    sales = run.read("status", "vehicle_sales_status")
    invoices = run.read("status", "invoice_verdicts")
    step("export", "vehicle_sales_status_csv", lambda: export_text(status_csv_rows(sales)))
    step("export", "invoice_verdicts_csv", lambda: export_text(invoices.select(*inv.VERDICT_COLUMNS)))
    orders = run.read("status", "service_ro_verdicts")
    accepted_orders = svc.with_ro_flags(orders.filter(F.col("prc") == "SUCCESS"))

    # Targets, built only from SUCCESS rows of the written status.
    step("targets", "vehicle_features", lambda: add_audit(vs.build_vehicle_features(sales), user, run_ms))
    step("targets", "sales_transactions", lambda: add_audit(vs.build_sales_transactions(sales), user, run_ms))
    step("targets", "sales_employees", lambda: vs.build_sales_employees(sales, sales_history))
    step("targets", "invoice_fact",
         lambda: add_audit(inv.build_invoice_fact(invoices, t.dealer_master, t.part_master, t.part_category), user, run_ms))
    step("targets", "invoice_customers", lambda: add_audit(inv.build_invoice_customers(invoices), user, run_ms))
    step("targets", "ro_parts",
         lambda: add_audit(svc.build_ro_parts(accepted_orders, t.part_master, t.part_category), user, run_ms))
    step("targets", "ro_technicians", lambda: add_audit(svc.build_ro_technicians(accepted_orders), user, run_ms))
    step("targets", "vin_master",
         lambda: add_audit(svc.build_vin_master(orders.filter(F.col("prc") == "SUCCESS")), user, run_ms))
    step("targets", "inventory", lambda: accepted(run.read("status", "inventory_status")))
    step("targets", "parts_purchases", lambda: accepted(run.read("status", "parts_purchase_status")))

    # Merged targets keep every column of the stored ones.
    def invoice_merge() -> DataFrame:
        lines = invoices.filter(F.col("prc") == "SUCCESS").withColumns(inv.calendar_columns("INV_CLOSE_DATE"))
        own = [f for f in invoice_history.schema if f.name in lines.columns and f.name not in AUDIT_COLUMNS]
        incoming = lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in own])
        return inv.upsert_lines(invoice_history, incoming, inv.LINE_KEY, user, run_ms)

    def sales_merge() -> DataFrame:
        deals = vs.accepted_latest_deals(sales).select(
            *vs.DEAL_KEY, "PURCHASE_ORDER_DATE", "DEAL_STATUS", "MAKE",
            parse_signed_decimal("VEHICLE_SALE_PRICE").alias("VEHICLE_SALE_PRICE"),
        )
        incoming = run.read("targets", "sales_transactions").select(*vs.DEAL_KEY, "EMP_ID", "EMP_TYPE", "EMP_NAME")
        return vs_upsert(sales_history, vs.add_deal_columns(incoming, deals), user, run_ms)

    def ro_merge() -> DataFrame:
        ok = orders.filter(F.col("prc") == "SUCCESS")
        latest = latest_per_key(
            ok.select(*svc.RO_KEY, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE", "file_ts", "src_file", "src_line"),
            svc.RO_KEY,
        ).select(*svc.RO_KEY, "RO_CLOSE_DATE", "TOTAL_REPAIR_ORDER_PRICE")
        return inv.upsert_lines(ro_history, latest, svc.RO_KEY, user, run_ms)

    step("targets", "invoice_fact_upsert", invoice_merge)
    step("targets", "sales_transactions_upsert", sales_merge)
    step("targets", "repair_order_upsert", ro_merge)

    return _finished(spark, done)


OUTPUTS = [
    "vehicle_sales_status", "invoice_verdicts", "service_ro_verdicts", "inventory_status", "parts_purchase_status",
    "vehicle_features", "sales_transactions", "sales_employees", "invoice_fact", "invoice_customers", "ro_parts",
    "ro_technicians", "vin_master", "invoice_fact_upsert", "sales_transactions_upsert", "repair_order_upsert",
]


def _finished(spark: SparkSession, done: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(n, int(done[n])) for n in OUTPUTS if n in done], "output string, rows long")


def accepted(status: DataFrame) -> DataFrame:
    """SUCCESS rows of a status table, without the verdict columns."""
    return status.filter(F.col("prc") == "SUCCESS").drop("prc", "rule_ids", "inference")


def revalidate_sales_status(spark: SparkSession, out: str, run_id: str, new_run_id: str) -> DataFrame:
    """Re-run the sales rules on a stored run after clearing the previous purchase order date of the
    rows that RV01 rejected; the patched status is written as ``new_run_id`` and the stored run is left
    as it is.  Returns the new run's rows."""
    stored = LoadRun(spark, out, run_id).read("status", "vehicle_sales_status")
    patch = F.array_contains("rule_ids", "RV01")
    patched = stored.withColumn(
        "PREV_PURCHASE_ORDER_DATE", F.when(patch, F.lit(None).cast("long")).otherwise(F.col("PREV_PURCHASE_ORDER_DATE"))
    ).drop("prc", "rule_ids", "inference")
    rechecked = vs.apply_rules(patched, vs.SALES_RULES)
    new_run = LoadRun(spark, out, new_run_id)
    new_run.write("status", "vehicle_sales_status", rechecked)
    return new_run.read("status", "vehicle_sales_status")


def vs_upsert(base: DataFrame, incoming: DataFrame, user: str, run_ms: int) -> DataFrame:
    return inv.upsert_lines(base, incoming, vs.DEAL_KEY, user, run_ms)


def export_text(status: DataFrame) -> DataFrame:
    """Status rows ready for delimited text: array columns become comma-joined strings."""
    return status.select(
        *[F.array_join(c, ",").alias(c) if t.startswith("array") else F.col(c) for c, t in status.dtypes]
    )
