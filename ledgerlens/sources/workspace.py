"""The shared folder jobs use for checkpoints and intermediate tables.

The cluster names it in ``spark.checkpoint.dir``. Nothing here falls back to a machine-local
temporary folder: on a cluster that folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raise if the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def run_stamp() -> str:
    """A sortable, unique id for one run or one table version."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/ledgerlens/{name}/{run_stamp()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    This cuts the lineage (later stages read the written files instead of recomputing), and
    the read-back table carries exact file statistics for the planner.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
