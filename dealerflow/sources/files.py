"""File sources and sinks: headerless delimited feeds, Avro tables, and status tables per run.

Delimited feeds are read with a declared all-text schema in layout order; the
delivery columns come from the file metadata (``src_file`` is the file name,
``file_ts`` its modification time).  Status tables are written one folder per
run (``run_id=<run>``), so rerunning a run replaces only that run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.sources.tables import FEED_COLUMNS

# The Avro data source ships with Spark; its short name is only registered when the
# spark-avro module is on the classpath, the class name always resolves.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str] | str, sep: str = "|", quote: str = '"'
) -> DataFrame:
    """Headerless delimited text with the given columns (or a feed name's layout), all as text.

    Adds ``src_file`` (file name) and ``file_ts`` (file modification time).  Packed
    list fields that contain the separator must be quoted.
    """
    names = FEED_COLUMNS[columns] if isinstance(columns, str) else list(columns)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", quote)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(
        *names,
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("src_file"),
        F.col("_metadata.file_modification_time").alias("file_ts"),
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as headerless delimited text, replacing the folder."""
    df.write.mode("overwrite").option("header", "false").option("sep", sep).csv(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro table by folder or glob, with its embedded schema."""
    return spark.read.format(AVRO).load(path)


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(AVRO).save(path)


def write_status(df: DataFrame, root: str, run_id: str, fmt: str = "parquet") -> str:
    """Write a run's status rows to ``root/run_id=<run>``; earlier runs are left as they are."""
    path = f"{root.rstrip('/')}/run_id={run_id}"
    df.write.mode("overwrite").format(AVRO if fmt == "avro" else fmt).save(path)
    return path


def read_status(spark: SparkSession, root: str, run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One run's status rows, or every run's with a ``run_id`` column."""
    reader = spark.read.format(AVRO if fmt == "avro" else fmt)
    if run_id is not None:
        return reader.load(f"{root.rstrip('/')}/run_id={run_id}").withColumn("run_id", F.lit(run_id))
    return reader.option("basePath", root).load(f"{root.rstrip('/')}/run_id=*").withColumn(
        "run_id", F.col("run_id").cast("string")
    )


def read_history(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The earlier target at ``path``, or an empty table of ``schema`` on a first load.

    Only a missing path means "no history"; any other read failure is raised.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).format(AVRO if fmt == "avro" else fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
