"""Scheduled jobs: several reports for one ``as_of`` or run date, with their outputs written.

Each job reads its tables once with their declared schemas (failing on a stored-type mismatch),
resolves the clock once, writes its side outputs as versioned tables under ``out_dir`` and
returns its headline result. When ``out_dir`` is not given, a new folder under the shared
checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import resolve_as_of, resolve_date
from ledgerlens.operators import anomaly, dashboard, extract, quality, reconcile, settlement, sla
from ledgerlens.plans import dated_results
from ledgerlens.sources.sinks import publish, read_published
from ledgerlens.sources.tables import load
from ledgerlens.sources.workspace import fresh_dir

DEFAULT_AS_OF = "2025-06-30 12:00:00"
DEFAULT_RUN_DATE = "2025-06-30"


def write_outputs(outputs: Mapping[str, DataFrame], out_dir: str, parallel: int = 8) -> dict[str, str]:
    """Publish each output as a new version of ``<out_dir>/<name>``; return the versions.

    The outputs are independent, so up to ``parallel`` of them are submitted at once and share
    the cluster instead of waiting for each other's small final stages.
    """
    if not outputs:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        pending = {name: pool.submit(publish, df, f"{out_dir}/{name}") for name, df in outputs.items()}
        return {name: job.result() for name, job in pending.items()}


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    return read_published(spark, f"{out_dir}/{name}")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir if out_dir else fresh_dir(spark, job)


def root_cause_investigation_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 out_dir: str | None = None) -> DataFrame:
    """Lag breaches, eligibility cross-check and load delays written; program gap analysis returned."""
    as_of = resolve_as_of(as_of)
    txn = load(spark, data_dir, "transactions")
    partners = load(spark, data_dir, "partners")
    loads = load(spark, data_dir, "edl_load_log")
    out = _out(spark, out_dir, "root_cause_investigation")
    write_outputs({
        "settlement_lag_breaches": settlement.settlement_lag_breaches(txn, as_of),
        "eligibility_check": settlement.eligibility_check(txn, partners, as_of),
        "load_delays": settlement.load_delays(loads, as_of),
    }, out)
    return settlement.settlement_gap_by_program(txn, as_of)


def daily_quality_checks_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Duplicate, orphan, outlier, status and volume checks written; the NULL check row returned."""
    as_of = resolve_as_of(as_of)
    txn = load(spark, data_dir, "transactions")
    partners = load(spark, data_dir, "partners")
    out = _out(spark, out_dir, "daily_quality_checks")
    write_outputs({
        "duplicate_keys": quality.duplicate_keys(txn),
        "orphan_records": quality.orphan_records(txn, partners, as_of),
        "group_zscore_outliers": anomaly.group_zscore_outliers(txn, as_of),
        "status_distribution": quality.status_distribution(txn, as_of),
        "daily_volume_trend": quality.daily_volume_trend(txn, as_of),
    }, out)
    return quality.null_check(txn, as_of)


def reconciliation_run_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                           audit_log: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Record breaks and phantoms written; the stamped program summary appended to the audit
    log, which is returned whole. A rerun appends the same rows again."""
    run_date = resolve_date(run_date)
    source = load(spark, data_dir, "edl_transactions")
    target = load(spark, data_dir, "reporting_transactions")
    out = _out(spark, out_dir, "reconciliation_run")
    write_outputs({
        "recon_record_breaks": reconcile.recon_record_breaks(source, target, run_date),
        "recon_phantoms": reconcile.recon_phantoms(source, target, run_date),
    }, out)
    log = audit_log if audit_log else f"{out}/recon_audit_log"
    return reconcile.recon_audit_append(reconcile.recon_summary(source, target, run_date), run_date, log)


def recon_audit_append(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       audit_log: str | None = None) -> DataFrame:
    """Append today's program summary to the audit log (a new log unless one is given)."""
    run_date = resolve_date(run_date)
    source = load(spark, data_dir, "edl_transactions", verify=False)
    target = load(spark, data_dir, "reporting_transactions", verify=False)
    log = audit_log if audit_log else fresh_dir(spark, "recon_audit_log")
    return reconcile.recon_audit_append(reconcile.recon_summary(source, target, run_date), run_date, log)


def profiling_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category counts, anomalies, settlement gaps and SLA figures written; null profiles returned."""
    txn = load(spark, data_dir, "transactions")
    cases = load(spark, data_dir, "cases")
    out = _out(spark, out_dir, "profiling_report")
    write_outputs({
        "category_counts_programs": quality.category_counts(txn),
        "category_counts_cases": quality.category_counts(cases),
        "zscore_anomalies": anomaly.zscore_anomalies(txn),
        "anomaly_summary": anomaly.anomaly_summary(txn),
        "settlement_gap_summary": settlement.settlement_gap_summary(txn),
        "sla_breach_summary": sla.sla_breach_summary(cases),
        "sla_by_priority": sla.sla_by_priority(cases),
        "sla_by_team": sla.sla_by_team(cases),
    }, out)
    # Each table's block stays together and in its column order.
    blocks = [quality.null_profile(df, keep_position=True).select(F.lit(i).alias("_block"), F.lit(name).alias("table_name"), "*")
              for i, (name, df) in enumerate((("transactions", txn), ("cases", cases)))]
    return blocks[0].unionByName(blocks[1]).orderBy("_block", "_pos").drop("_block", "_pos")


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          bins: int = 40) -> DataFrame:
    """Status mix, SLA rate by priority and resolution by team published as new panel versions
    (replacing what readers see); the amount histogram returned."""
    txn = load(spark, data_dir, "transactions")
    cases = load(spark, data_dir, "cases")
    out = _out(spark, out_dir, "dashboard")
    write_outputs({
        "status_mix": dashboard.status_mix(txn),
        "sla_rate_by_priority": dashboard.sla_rate_by_priority(cases),
        "avg_resolution_by_team": dashboard.avg_resolution_by_team(cases),
    }, out)
    return dashboard.amount_histogram(txn, bins=bins)


def bi_extract_publish_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           dest: str | None = None) -> DataFrame:
    """Build the extract and publish it as a new version of the table at ``dest``.

    Readers see the previous version until the new one is committed. Storage order is free, so
    the extract is written unsorted; the returned table is the published version.
    """
    txn = load(spark, data_dir, "transactions")
    partners = load(spark, data_dir, "partners")
    programs = load(spark, data_dir, "programs")
    dest = dest if dest else fresh_dir(spark, "bi_extract")
    publish(extract.bi_extract(txn, partners, programs, resolve_as_of(as_of), ordered=False), dest)
    return read_published(spark, dest).select(*extract.BI_EXTRACT_COLUMNS)


def recon_backfill_job(spark: SparkSession, data_dir: str, first="2025-06-01", last="2025-07-02",
                       dest: str | None = None, dates_per_write: int = 7, run_id: str | None = None) -> DataFrame:
    """Reconcile every date of [first, last] per program into ``dest``, one partition per date.

    A new run replaces earlier results of its dates. When the last run over the same range was stopped,
    calling again finishes it: only the dates that it hasn't marked as done are reconciled, up to
    ``dates_per_write`` at a time. A ``run_id`` names the run to start or to finish instead.
    """
    lo, hi = resolve_date(first), resolve_date(last)
    dest = dest if dest else fresh_dir(spark, "recon_backfill")
    source = load(spark, data_dir, "edl_transactions")
    target = load(spark, data_dir, "reporting_transactions")

    def reconciled(dates: list) -> DataFrame:
        return reconcile.reconcile_by_date(source.where(F.col("load_date").isin(dates)),
                                           target.where(F.col("report_date").isin(dates)), "program_code")

    run_id = run_id or dated_results.open_run(spark, dest, f"{lo}..{hi}")
    dated_results.replace_dates(spark, dest, run_id, date_range(lo, hi), reconciled, dates_per_write)
    dated_results.close_run(spark, dest, run_id)
    return read_backfill(spark, dest).where(F.col("run_date").between(lo, hi))


def read_backfill(spark: SparkSession, dest: str) -> DataFrame:
    """The latest finished result of every date of the backfill at ``dest``."""
    return dated_results.read_current(spark, dest)


def date_range(first, last) -> list:
    """Every calendar date from ``first`` to ``last`` inclusive."""
    lo, hi = resolve_date(first), resolve_date(last)
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
