"""Reconciling past dates again after corrected payment versions arrived on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_literal, resolve_as_of, ts_literal
from ledgerlens.operators.reconcile import pair_sides, side_totals
from ledgerlens.plans import dated_results
from ledgerlens.plans.jobs import date_range
from ledgerlens.sources.schemas import RECON_AUDIT_LOG
from ledgerlens.sources.tables import load
from ledgerlens.sources.workspace import fresh_dir, materialize


def snapshots(arrivals: DataFrame, cutoffs: Sequence) -> DataFrame:
    """Per payment the version that held at each cut-off (``v0``, ``v1``, ...), NULL before its first one."""
    version = F.struct("loaded_at", F.col("transaction_date").cast("date").alias("run_date"), "program_code", "incentive_amount")
    return arrivals.where(F.col("loaded_at") < ts_literal(max(map(resolve_as_of, cutoffs)))).groupBy("transaction_id").agg(*[
        F.max(F.when(F.col("loaded_at") < ts_literal(cut), version)).alias(f"v{n}") for n, cut in enumerate(cutoffs)])


def changed_dates(held: DataFrame, n: int, within: Column) -> DataFrame:
    """The dates whose payments differ between cut-off ``n - 1`` and ``n``: a new version changes both the
    date that it names and the one that the version before it named."""
    before, after = F.col(f"v{n - 1}"), F.col(f"v{n}")
    return held.where(~after.eqNullSafe(before)).select(F.explode(F.array(before["run_date"], after["run_date"])).alias("run_date")) \
        .where(within).distinct()


def recon_rerun_job(spark: SparkSession, data_dir: str, first="2025-06-01", last="2025-06-23",
                    cutoffs: Sequence = ("2025-06-24 00:00:00", "2025-06-30 12:00:00"), dest: str | None = None,
                    dates_per_write: int = 7) -> DataFrame:
    """Reconcile the dates at the first cut-off, and those changed since again at each later one.

    Every run replaces the current result of its dates and stays in the history, which is returned with
    ``run_no``. A run is known by its cut-off, so after a stop the same call with the same ``dest`` does
    only what is left. Dates without payments on either side have no rows.
    """
    dest = dest or fresh_dir(spark, "recon_rerun")
    within = F.col("run_date").between(date_literal(first), date_literal(last))
    sides = [materialize(snapshots(load(spark, data_dir, name), cutoffs), "recon_snapshots") for name in ("transactions", "reporting_arrivals")]
    names = [f"{n + 1:04d}-{resolve_as_of(cut).isoformat()}" for n, cut in enumerate(cutoffs)]
    for n, name in enumerate(names):
        dates = date_range(first, last)
        if n:
            changed = {r["run_date"] for side in sides for r in changed_dates(side, n, within).collect()}
            dates = [d for d in dates if d in changed]
        totals = [materialize(side_totals(side.select(f"v{n}.*").where(within), "run_date", "program_code"), "recon_totals") for side in sides]

        def reconciled(chunk: list, totals=totals) -> DataFrame:
            return pair_sides(*[t.where(F.col("run_date").isin(chunk)) for t in totals], "program_code")

        dated_results.replace_dates(spark, dest, name, dates, reconciled, dates_per_write)
    return dated_results.read_history(spark, dest).where(F.col("run_id").isin(names)).select(
        F.substring("run_id", 1, 4).cast("int").alias("run_no"), *RECON_AUDIT_LOG.fieldNames())
