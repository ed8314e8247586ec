"""Reconciliation results kept per date, replaced date by date, with every run's results kept as history.

A run writes its rows in parts and then marks the part's dates as done. Readers see only marked parts:
the latest one of a date is its current result, and all together are the history. So a stopped run leaves
nothing half visible, and going on with it does only the dates it hasn't marked. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from ledgerlens.sources.schemas import RECON_AUDIT_LOG
from ledgerlens.sources.sinks import read_if_present, write_new
from ledgerlens.sources.workspace import run_stamp

DONE_DATES = StructType([StructField("run_id", StringType()), StructField("part", StringType()), StructField("run_date", DateType())])
RUNS = StructType([StructField("run_id", StringType()), StructField("scope", StringType()), StructField("finished", BooleanType())])


def _append(spark: SparkSession, rows: list[tuple], schema: StructType, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def open_run(spark: SparkSession, dest: str, scope: str) -> str:
    """The id of the latest run over ``scope`` if it was stopped, else that of a new one."""
    runs = read_if_present(spark, f"{dest}/runs", RUNS).groupBy("run_id").agg(F.max("scope").alias("scope"), F.max("finished").alias("finished"))
    last = runs.where(F.col("scope") == scope).orderBy(F.desc("run_id")).first()
    if last is not None and not last["finished"]:
        return last["run_id"]
    run_id = run_stamp()
    _append(spark, [(run_id, scope, False)], RUNS, f"{dest}/runs")
    return run_id


def close_run(spark: SparkSession, dest: str, run_id: str) -> None:
    _append(spark, [(run_id, None, True)], RUNS, f"{dest}/runs")


def replace_dates(spark: SparkSession, dest: str, run_id: str, dates: Sequence, results: Callable[[list], DataFrame],
                  dates_per_write: int = 7) -> None:
    """Write ``results`` for those ``dates`` that the run hasn't done yet, so many at a time."""
    marks = read_if_present(spark, f"{dest}/done", DONE_DATES)
    done = {r["run_date"] for r in marks.where(F.col("run_id") == run_id).select("run_date").distinct().collect()}
    pending = [d for d in dates if d not in done]
    for i in range(0, len(pending), dates_per_write):
        chunk, part = pending[i:i + dates_per_write], run_stamp()
        rows = results(chunk).select(*RECON_AUDIT_LOG.fieldNames()).withColumn("part", F.lit(part))
        write_new(rows, f"{dest}/data/{part}", ["run_date"])
        _append(spark, [(run_id, part, d) for d in chunk], DONE_DATES, f"{dest}/done")


def _marked(spark: SparkSession, dest: str, marks: DataFrame) -> DataFrame:
    """The rows of the marked parts and dates, with ``run_id`` where the marks have it."""
    parts = [r["part"] for r in marks.select("part").distinct().collect()]
    schema = StructType([*RECON_AUDIT_LOG.fields, StructField("part", StringType())])
    rows = [spark.read.schema(schema).parquet(f"{dest}/data/{part}") for part in parts] or [spark.createDataFrame([], schema)]
    return reduce(DataFrame.union, rows).join(marks, ["run_date", "part"])


def read_current(spark: SparkSession, dest: str) -> DataFrame:
    """The latest finished result of every date."""
    latest = read_if_present(spark, f"{dest}/done", DONE_DATES).groupBy("run_date").agg(F.max("part").alias("part"))
    return _marked(spark, dest, latest).select(*RECON_AUDIT_LOG.fieldNames())


def read_history(spark: SparkSession, dest: str) -> DataFrame:
    """The finished results of every run, each row with its ``run_id``."""
    marks = read_if_present(spark, f"{dest}/done", DONE_DATES).distinct()
    return _marked(spark, dest, marks).select("run_id", *RECON_AUDIT_LOG.fieldNames())
