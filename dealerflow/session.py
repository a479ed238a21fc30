"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Constraint propagation re-derives every filter through every alias; over the wide,
# rule-heavy projections of the status tables it grows exponentially, so it is off.
JOB_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

DEFAULTS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "dealerflow", **conf: str) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling on; extra settings override."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session supplied by the caller."""
    for k, v in JOB_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark
