"""Tables kept in key buckets, so that a merge reads and writes only the buckets whose keys it touches.

Each merge writes the touched buckets to a folder of its own version and then lists them in the manifest.  The current table is the
newest listed version of every bucket.  A merge that was stopped has left no trace there, and repeating one replaces its own version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.sources.files import read_history

BUCKETS = 64


class BucketTable:
    """A table of ``schema`` under ``path``, with rows dealt over ``buckets`` by ``keys``; keep these the same for all merges."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self.schema = T.StructType.fromDDL(schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, or the newest older than ``before``."""
        listed = read_history(self.spark, f"{self.path}/manifest", T.StructType.fromDDL("bucket int, version long"))
        if before is not None:
            listed = listed.filter(F.col("version") < before)
        return {r.bucket: r.version for r in listed.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/rows/version={v}/bucket={b}" for b, v in versions.items()))

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self.versions())

    def merge(self, changes: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``changes`` touch by ``combine(stored rows of these buckets, changes)``, as ``version``."""
        touched = {r.bucket for r in changes.select(self._bucket().alias("bucket")).distinct().collect()}
        if not touched:
            return
        stored = self._rows({b: v for b, v in self.versions(before=version).items() if b in touched})
        rows = combine(stored, changes).select(*self.schema.names, self._bucket().alias("bucket"))
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/version={version}")
        listed = self.spark.createDataFrame([(b,) for b in sorted(touched)], "bucket int").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/manifest/version={version}")
