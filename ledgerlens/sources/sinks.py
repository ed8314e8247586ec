"""Writing results: append-only logs and versioned tables that readers see whole or not at all.

Writers never delete anything. A versioned table keeps each version under
``<dest>/data/version=<id>`` and records the version in ``<dest>/commits`` only after its data
job has committed. Readers pick the newest committed version, so a reader never sees a partly
written table, and a failed write leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.workspace import run_stamp


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table; earlier rows are never touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write to a location that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there. Other errors raise."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_versions(spark: SparkSession, dest: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{dest}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, dest: str) -> str | None:
    commits = committed_versions(spark, dest)
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def publish(df: DataFrame, dest: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``dest`` and commit it; return the version."""
    spark = df.sparkSession
    version = run_stamp()
    write_new(df, f"{dest}/data/version={version}", partition_by)
    marker = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
    marker.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{dest}/commits")
    return version


def read_published(spark: SparkSession, dest: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at ``dest``, or None if nothing is committed."""
    version = latest_version(spark, dest)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{dest}/data/version={version}")
