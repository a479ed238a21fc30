"""Re-judging stored status rows after the dealer master was corrected.

Of all rules, only one for each feed reads the master: that on unknown dealers.  A correction can therefore be applied to the stored
rule ids alone; the feeds aren't read and no other rule runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import new_folder
from dealerflow.operators.lookup import dealer_names, match_earlier
from dealerflow.operators.rules import REJECT
from dealerflow.plans.invoice import VERDICT_RULES
from dealerflow.plans.service import RO_VERDICT_RULES
from dealerflow.plans.stock import PURCHASE_RULES
from dealerflow.plans.vehicle_sales import SALES_RULES
from dealerflow.sources.files import read_status, write_status
from dealerflow.sources.tables import Tables

#: The rule of each feed that holds when the dealer master has no name for the row's dealer.
UNKNOWN_DEALER_RULES = {"vehicle_sales": "RV05", "invoice": "RI07", "service": "RS01", "parts_purchase": "RP01"}
_REJECTING = sorted({r.rule_id for r in (*SALES_RULES, *VERDICT_RULES, *RO_VERDICT_RULES, *PURCHASE_RULES) if r.action == REJECT})


def changed_by_master(status: DataFrame, dealer_master: DataFrame) -> DataFrame:
    """The ``status`` rows whose rule ids a changed ``dealer_master`` alters, with ``new_rule_ids`` and ``new_prc``.

    Repeated rows stay.  Null rule ids count as none; rows of feeds without such a rule never change.
    """
    rule = F.element_at(F.create_map(*[F.lit(x) for pair in UNKNOWN_DEALER_RULES.items() for x in pair]), F.col("feed"))
    named = dealer_names(dealer_master, "__code").filter("DLR_NAME is not null").select("__code", F.lit(True).alias("__named"))
    coded = status.withColumns({"__rule": rule, "__code": F.nullif(F.upper(F.trim("DLR_CODE")), F.lit(""))}).filter("__rule is not null")
    ids = F.array_compact(F.coalesce("rule_ids", F.array().cast("array<string>")))
    judged = match_earlier(coded, named, ["__code"]).withColumns({"__ids": ids, "__unknown": F.col("__named").isNull()})
    others = F.filter("__ids", lambda x: x != F.col("__rule"))
    new_ids = F.array_sort(F.array_distinct(F.when(F.col("__unknown"), F.array_append(others, F.col("__rule"))).otherwise(others)))
    rejected = F.arrays_overlap("new_rule_ids", F.array(*map(F.lit, _REJECTING)))
    return (
        judged.filter(F.array_contains("__ids", F.col("__rule")) != F.col("__unknown"))
        .withColumn("new_rule_ids", new_ids)
        .withColumn("new_prc", F.when(rejected, "REJECTED").otherwise("SUCCESS"))
        .select(*status.columns, "new_rule_ids", "new_prc")
    )


def store_recheck(status: DataFrame, dealer_master: DataFrame, out: str, run_id: str) -> DataFrame:
    """Write the rows that the corrected master changes as run ``run_id`` under ``out``, and return them.

    Each has its new verdict in ``prc`` and ``rule_ids``, and the run and verdict that it corrects in ``corrected_run_id`` and
    ``old_prc``.  Runs stored before are left as they are.
    """
    changed = changed_by_master(status, dealer_master)
    kept = [c for c in status.columns if c not in ("run_id", "prc", "rule_ids")]
    write_status(changed.select(
        *kept, F.col("run_id").alias("corrected_run_id"), F.col("prc").alias("old_prc"), F.col("new_prc").alias("prc"),
        F.col("new_rule_ids").alias("rule_ids")), out, run_id)
    return read_status(status.sparkSession, out, run_id)


def master_change_recheck(spark: SparkSession, root: str) -> DataFrame:
    """Stored status rows whose verdict or reasons the present dealer master changes, written as a run of their own."""
    t = Tables(spark, root)
    rows = store_recheck(t.stored_status, t.dealer_master, new_folder(spark, "recheck"), "MASTER_CHANGE")
    return rows.select(F.col("corrected_run_id").alias("run_id"), "feed", "src_file", "src_line", "DLR_CODE", "old_prc",
                       F.col("prc").alias("new_prc"), F.col("rule_ids").alias("new_rule_ids"))
