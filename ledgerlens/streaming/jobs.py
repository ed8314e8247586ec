"""Structured Streaming versions of the checks: results kept current as rows arrive.

Every query reads a folder of Parquet files as a stream, in arrival order, and keeps its
progress in a checkpoint under ``work_dir``. After a stop, starting the same query with the
same ``work_dir`` resumes from the last committed batch: no row is lost or counted twice.

Three result styles are used:

* aggregates (daily volume, status counts, reconciliation) keep their state in the state
  store with no watermark, so late rows always update their group, and publish the complete,
  small result as a new table version after every batch;
* alerts are written through the file sink, whose commit log makes each batch exactly-once;
* the current-state table is merged per batch; the merge is idempotent, so a batch that is
  replayed after a failure changes nothing.

``run`` drives a query until everything available has been processed, then stops it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerlens.functions.dates import minute_boundaries_crossed
from ledgerlens.functions.rules import DEFAULT_SLA_HOURS, is_sla_breach, sla_threshold
from ledgerlens.operators import reconcile
from ledgerlens.operators.quality import known_keys
from ledgerlens.plans.current_state import compact, merge_into, read_current
from ledgerlens.sources.schemas import (
    CASES,
    EDL_LOAD_LOG,
    EDL_TRANSACTIONS,
    RECON_AUDIT_LOG,
    REPORTING_TRANSACTIONS,
    TRANSACTIONS,
)
from ledgerlens.sources.sinks import publish, read_published
from ledgerlens.sources.tables import load, table_path
from ledgerlens.sources.workspace import fresh_dir, materialize


def arrivals(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``file_glob``) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_arrivals(spark: SparkSession, data_dir: str, name: str, schema: StructType, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals of the table ``name`` kept in ``data_dir``.

    With ``file_glob`` the folder itself is the landing area. Otherwise the table is
    ``<data_dir>/<name>.parquet``: a single file is streamed from its folder, a folder of part
    files is streamed as the landing area.
    """
    if file_glob:
        return arrivals(spark, data_dir, schema, file_glob, max_files_per_trigger)
    path = table_path(data_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        return arrivals(spark, data_dir, schema, f"{name}.parquet", max_files_per_trigger)
    return arrivals(spark, path, schema, "*.parquet", max_files_per_trigger)


def _result(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The committed result, or an empty one when no batch has run yet."""
    found = read_published(spark, table, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> None:
    """Start the query with its checkpoint; with ``once``, process what is available and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks, for states that grow with the ids seen."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _snapshot_to(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table)
    return write


# Aggregates kept current


def daily_volume_stream(txn: DataFrame) -> DataFrame:
    """Per transaction date: rows and amount. No watermark: a row weeks late updates its day."""
    return (
        txn.where(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").cast("date").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("record_count"),
             F.sum("incentive_amount").cast("decimal(28,2)").alias("total_incentive_amount"))
    )


def status_counts_stream(txn: DataFrame) -> DataFrame:
    """Per status as stored, NULL included: rows so far."""
    return txn.groupBy("status").agg(F.count(F.lit(1)).alias("record_count"))


def run_aggregate(agg: DataFrame, work_dir: str, once: bool = True) -> str:
    """Keep ``agg`` current in the versioned table ``<work_dir>/result``; return its location."""
    table = f"{work_dir}/result"
    run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_to(table)), f"{work_dir}/checkpoint", once)
    return table


def stream_daily_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "stream_daily_volume")
    txn = table_arrivals(spark, data_dir, "transactions", TRANSACTIONS, file_glob, max_files_per_trigger)
    agg = daily_volume_stream(txn)
    return _result(spark, run_aggregate(agg, work_dir), agg.schema)


def stream_status_distribution(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "stream_status_distribution")
    txn = table_arrivals(spark, data_dir, "transactions", TRANSACTIONS, file_glob, max_files_per_trigger)
    agg = status_counts_stream(txn)
    return _result(spark, run_aggregate(agg, work_dir), agg.schema)


def recon_totals_stream(source: DataFrame, target: DataFrame, key: str = "program_code") -> DataFrame:
    """Both sides' rows as one stream of per-(date, side, key) counts and totals."""
    s = source.select(F.col("load_date").alias("run_date"), key, "incentive_amount", F.lit("source").alias("side"))
    t = target.select(F.col("report_date").alias("run_date"), key, "incentive_amount", F.lit("target").alias("side"))
    return (
        s.unionByName(t)
        .groupBy("run_date", "side", key)
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.round(F.sum("incentive_amount"), 2).cast("decimal(28,2)").alias("amount_total"))
    )


def _summary_to(table: str, key: str) -> Callable[[DataFrame, int], None]:
    def write(totals: DataFrame, batch_id: int) -> None:
        totals = materialize(totals, "stream_recon_totals")
        by_side = {side: totals.where(F.col("side") == side).drop("side") for side in ("source", "target")}
        publish(reconcile.pair_sides(by_side["source"], by_side["target"], key), table)
    return write


def stream_recon_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source_glob: str | None = None, target_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per run date and program, the reconciliation of everything that has arrived on either side."""
    work_dir = work_dir or fresh_dir(spark, "stream_recon_summary")
    source = table_arrivals(spark, data_dir, "edl_transactions", EDL_TRANSACTIONS, source_glob, max_files_per_trigger)
    target = table_arrivals(spark, data_dir, "reporting_transactions", REPORTING_TRANSACTIONS, target_glob,
                            max_files_per_trigger)
    table = f"{work_dir}/result"
    totals = recon_totals_stream(source, target)
    run(totals.writeStream.outputMode("complete").foreachBatch(_summary_to(table, "program_code")),
        f"{work_dir}/checkpoint")
    return _result(spark, table, RECON_AUDIT_LOG).select(*RECON_AUDIT_LOG.fieldNames())


# Alerts, exactly once through the file sink


def run_alerts(alerts: DataFrame, work_dir: str, once: bool = True) -> str:
    """Append ``alerts`` to the Parquet table ``<work_dir>/alerts``; return its location."""
    path = f"{work_dir}/alerts"
    run(alerts.writeStream.format("parquet").outputMode("append").option("path", path),
        f"{work_dir}/checkpoint", once)
    return path


def orphan_alerts_stream(txn: DataFrame, partners: DataFrame) -> DataFrame:
    """Arriving rows whose partner id matches no partner record (NULL always alerts)."""
    return txn.join(known_keys(partners, "partner_id"), "partner_id", "left_anti").select(
        "transaction_id", "partner_id", "transaction_date", "incentive_amount", "loaded_at"
    )


def load_delay_alerts_stream(loads: DataFrame, systems=("INCENTIVES", "SETTLEMENTS")) -> DataFrame:
    """Each arriving load of the named systems with its delay in minutes against schedule."""
    return loads.where(F.col("source_system").isin(list(systems))).select(
        "load_id", "source_system", "load_timestamp", "record_count",
        F.col("status").alias("load_status"),
        minute_boundaries_crossed(F.col("expected_load_time"), F.col("load_timestamp")).alias("load_delay_minutes"),
    )


def sla_breach_alerts_stream(cases: DataFrame, sla_hours=DEFAULT_SLA_HOURS) -> DataFrame:
    """One alert per breaching case id. Seen ids stay in the state store, so a case never
    alerts twice, across restarts too."""
    threshold = sla_threshold(F.col("priority"), sla_hours)
    return (
        cases.where(is_sla_breach(F.col("resolution_hours"), threshold))
        .dropDuplicates(["case_id"])
        .select("case_id", "customer_id", "priority", "assigned_team", "created_date", "resolution_hours",
                threshold.alias("sla_threshold"))
    )


def stream_orphan_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "stream_orphan_alerts")
    txn = table_arrivals(spark, data_dir, "transactions", TRANSACTIONS, file_glob, max_files_per_trigger)
    alerts = orphan_alerts_stream(txn, load(spark, data_dir, "partners"))
    return spark.read.schema(alerts.schema).parquet(run_alerts(alerts, work_dir))


def stream_load_delay_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "stream_load_delay_alerts")
    loads = table_arrivals(spark, data_dir, "edl_load_log", EDL_LOAD_LOG, file_glob, max_files_per_trigger)
    alerts = load_delay_alerts_stream(loads)
    return spark.read.schema(alerts.schema).parquet(run_alerts(alerts, work_dir))


def stream_sla_breach_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "stream_sla_breach_alerts")
    cases = table_arrivals(spark, data_dir, "cases", CASES, file_glob, max_files_per_trigger)
    alerts = sla_breach_alerts_stream(cases)
    with disk_backed_state(spark):
        path = run_alerts(alerts, work_dir)
    return spark.read.schema(alerts.schema).parquet(path)


# Current-state table merged per batch


def stream_transactions_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None,
                               compact_every: int = 50) -> DataFrame:
    """Keep the current-state table (latest version per id) up to date as versions arrive.

    Each batch adds its changes; every ``compact_every`` batches they are folded into a new full table.
    """
    work_dir = work_dir or fresh_dir(spark, "stream_transactions_ingest")
    txn = table_arrivals(spark, data_dir, "transactions", TRANSACTIONS, file_glob, max_files_per_trigger)
    table = f"{work_dir}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table, batch, "transaction_id", "loaded_at")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table, TRANSACTIONS, "transaction_id", "loaded_at")

    run(txn.writeStream.foreachBatch(merge), f"{work_dir}/checkpoint")
    return read_current(spark, table, TRANSACTIONS, "transaction_id", "loaded_at")
