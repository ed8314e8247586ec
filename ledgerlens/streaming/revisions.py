"""Continuous reconciliation of payment versions that arrive, and are revised, on two sides.

Both sides are one stream, grouped by payment. The state of a payment is the latest version that each
side has sent, so an older version that arrives late changes nothing. Whenever a payment gets new rows,
its outcome is written again: a break, a changed break, or none, which withdraws an earlier one. Readers
take the last outcome of each payment. A batch that is repeated after a failure writes the same outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.functions.dates import ts_literal
from ledgerlens.operators.current_state import latest_per_key
from ledgerlens.sources.schemas import REPORTING_ARRIVALS, TRANSACTIONS
from ledgerlens.sources.sinks import read_if_present
from ledgerlens.sources.workspace import fresh_dir
from ledgerlens.streaming.jobs import disk_backed_state, run, table_arrivals

SHOWN = ["loaded_at", "transaction_date", "incentive_amount", "status"]


def latest_on_both_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per payment the latest version on either side, as the structs ``source`` and ``target``."""
    both = source.select("transaction_id", F.lit(True).alias("ours"), *SHOWN).unionByName(
        target.select("transaction_id", F.lit(False).alias("ours"), *SHOWN))
    version = F.struct(*SHOWN)
    return both.groupBy("transaction_id").agg(
        F.max(F.when(F.col("ours"), version)).alias("source"), F.max(F.when(~F.col("ours"), version)).alias("target"))


def outcomes(latest: DataFrame, start) -> DataFrame:
    """Each payment with its ``break_type``: NULL if the sides agree, or if neither version is dated ``start`` or later."""
    def differ(column: str):
        return F.col(f"source.{column}") != F.col(f"target.{column}")

    begins = ts_literal(start)
    in_scope = F.coalesce(F.col("source.transaction_date") >= begins, F.lit(False)) | F.coalesce(F.col("target.transaction_date") >= begins, F.lit(False))
    kind = (F.when(~in_scope, None).when(F.col("target").isNull(), "NOT_IN_TARGET").when(F.col("source").isNull(), "PHANTOM_IN_TARGET")
            .when(differ("incentive_amount"), "AMOUNT_MISMATCH").when(differ("status"), "STATUS_MISMATCH"))
    return latest.select(
        "transaction_id", F.col("source.incentive_amount").alias("source_amount"), F.col("target.incentive_amount").alias("target_amount"),
        F.col("source.status").alias("source_status"), F.col("target.status").alias("target_status"),
        F.col("source.loaded_at").alias("source_loaded_at"), F.col("target.loaded_at").alias("target_loaded_at"), kind.alias("break_type"))


def stream_revision_recon(spark: SparkSession, data_dir: str, start="2025-04-01 00:00:00", work_dir: str | None = None,
                          source_glob: str | None = None, target_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The payments that break between source and reporting system, after everything that has arrived."""
    work_dir = work_dir or fresh_dir(spark, "stream_revision_recon")
    source = table_arrivals(spark, data_dir, "transactions", TRANSACTIONS, source_glob, max_files_per_trigger)
    target = table_arrivals(spark, data_dir, "reporting_arrivals", REPORTING_ARRIVALS, target_glob, max_files_per_trigger)
    found = outcomes(latest_on_both_sides(source, target), start)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{work_dir}/outcomes")

    with disk_backed_state(spark):
        run(found.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/checkpoint")
    written = read_if_present(spark, f"{work_dir}/outcomes", StructType([*found.schema.fields, StructField("batch", LongType())]))
    return latest_per_key(written, "transaction_id", "batch").drop("batch").where(F.col("break_type").isNotNull())
