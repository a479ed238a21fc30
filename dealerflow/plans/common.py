"""Steps shared by the feed jobs: cleaning, history lookups and audit stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.text import clean
from dealerflow.operators.order import pick_per_key
from dealerflow.sources.tables import FEED_COLUMNS

# Run parameters of the standard daily load.
RUN_USER = "etl_user"
RUN_TIME_MS = 1735776000000


def cleaned_feed(feed: DataFrame, name: str) -> DataFrame:
    """All layout columns trimmed, upper-cased and blank-to-null; delivery columns untouched."""
    return feed.withColumns({c: clean(c) for c in FEED_COLUMNS[name]})


def current_versions(
    history: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    clean_keys: bool = True,
) -> DataFrame:
    """The current version per key of a stored target: greatest ``order``; dropped if soft-deleted.

    Returns ``keys`` plus ``values`` for keys whose chosen row has no ``DELETED_DATE``.
    """
    cols = [(clean(k) if clean_keys else F.col(k)).alias(k) for k in keys]
    extra = [c for c in dict.fromkeys([*order, *values, "DELETED_DATE"]) if c not in keys]
    slim = history.select(*cols, *[F.col(c) for c in extra])
    picked = pick_per_key(slim, keys, [F.col(c) for c in order], largest=True)
    return picked.filter(F.col("DELETED_DATE").isNull()).select(*keys, *values)


def latest_live_value(
    history: DataFrame, keys: Sequence[str], value: str, alias: str
) -> DataFrame:
    """Greatest ``value`` per cleaned key among history rows that are not soft-deleted."""
    return (
        history.filter(F.col("DELETED_DATE").isNull())
        .select(*[clean(k).alias(k) for k in keys], F.col(value))
        .groupBy(*keys)
        .agg(F.max(value).alias(alias))
    )


def add_audit(df: DataFrame, user: str = RUN_USER, run_ms: int = RUN_TIME_MS) -> DataFrame:
    """Audit stamps of a load: created and updated by the run, not deleted."""
    return df.withColumns(
        {
            "CREATED_BY": F.lit(user),
            "CREATED_DATE": F.lit(run_ms).cast("long"),
            "UPDATED_BY": F.lit(user),
            "UPDATED_DATE": F.lit(run_ms).cast("long"),
            "DELETED_BY": F.lit(None).cast("string"),
            "DELETED_DATE": F.lit(None).cast("long"),
        }
    )
