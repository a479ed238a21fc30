"""Checks over the status rows that earlier load runs stored: stamps, looked-up values and rule hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.functions.text import clean
from dealerflow.sources.tables import DEALER_ATTRIBUTES, Tables


def run_stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load run, whether all its rows carry one update stamp, later than that of the run before."""
    runs = Tables(spark, root).stored_status.groupBy("run_id").agg(
        F.count("*").alias("run_rows"), F.count_if(F.col("UPDATED_DATE").isNull()).alias("unstamped_rows"),
        F.min("UPDATED_DATE").alias("first_stamp"), F.max("UPDATED_DATE").alias("last_stamp"),
    )
    one = (F.col("unstamped_rows") == 0) & (F.col("first_stamp") == F.col("last_stamp"))
    before = F.lag("last_stamp").over(Window.orderBy("run_id"))  # one row per run
    return runs.withColumns({"one_stamp": F.coalesce(one, F.lit(False)), "later_than_previous": F.col("first_stamp") > before})


def stored_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load run and dealer attribute, stored values that the dealer master doesn't hold (any more).

    A code listed several times in the master may have any of its values.  Equal status rows are
    counted before the join, so a dealer with very many rows takes part in it with few.
    """
    t = Tables(spark, root)
    stored = t.stored_status.groupBy("run_id", clean("DLR_CODE").alias("code"), *DEALER_ATTRIBUTES).agg(F.count("*").alias("n"))
    master = t.dealer_master.groupBy(clean("DLR_CODE").alias("code")).agg(
        F.lit(True).alias("known"), *[F.collect_set(c).alias(f"{c}_values") for c in DEALER_ATTRIBUTES],
        *[F.bool_or(F.col(c).isNull()).alias(f"{c}_missing") for c in DEALER_ATTRIBUTES],
    )
    found = F.col("known").isNotNull()

    def counts(c: str):
        agrees = F.when(F.col(c).isNull(), F.col(f"{c}_missing")).otherwise(F.array_contains(f"{c}_values", F.col(c)))
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        return F.struct(
            F.lit(c).alias("column_name"), rows(found).alias("matched_rows"), rows(found & ~agrees).alias("differing_rows"),
            rows(found & ~agrees & F.col(c).isNull()).alias("lost_rows"), rows(~found & F.col(c).isNotNull()).alias("unfounded_rows"),
        )

    per_run = stored.join(master, "code", "left").groupBy("run_id").agg(F.array(*map(counts, DEALER_ATTRIBUTES)).alias("counts"))
    return per_run.select("run_id", F.inline("counts"))


def run_verdict_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, load run and rule, how often the rule hit compared with the feed's run before."""
    status = Tables(spark, root).stored_status
    by_run = Window.partitionBy("feed").orderBy("run_id")
    runs = status.groupBy("feed", "run_id").agg(F.count("*").alias("run_rows")).select(
        "*", F.lag("run_id").over(by_run).alias("prev_run_id"), F.lag("run_rows").over(by_run).alias("prev_rows")
    ).filter("prev_run_id is not null")
    hits = (
        status.select("feed", "run_id", F.explode(F.array_distinct("rule_ids")).alias("rule_id")).filter("rule_id is not null")
        .groupBy("feed", "run_id", "rule_id").agg(F.count("*").alias("hits"))
    )
    following = runs.select("feed", F.col("run_id").alias("next"), F.col("prev_run_id").alias("run_id"))
    earlier = hits.join(following, ["feed", "run_id"]).select("feed", F.col("next").alias("run_id"), "rule_id", F.lit(0).alias("hits"), F.col("hits").alias("prev_hits"))
    both = hits.withColumn("prev_hits", F.lit(0)).unionByName(earlier).groupBy("feed", "run_id", "rule_id").agg(
        F.sum("hits").alias("hits"), F.sum("prev_hits").alias("prev_hits")
    )
    return both.join(runs, ["feed", "run_id"]).select(
        "feed", "run_id", "rule_id", "prev_run_id", "hits", "run_rows", "prev_hits", "prev_rows",
        (F.col("hits") / F.col("run_rows") - F.col("prev_hits") / F.col("prev_rows")).alias("share_change"),
        F.when(F.col("prev_hits") == 0, "new").when(F.col("hits") == 0, "gone").otherwise("kept").alias("change"),
    )
