"""Jobs over the latest version of every payment: partner history, validation gate, causes of delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.functions.dates import resolve_as_of
from ledgerlens.operators import history, payments
from ledgerlens.operators.current_state import current_transactions
from ledgerlens.operators.workload import team_workload_daily as _team_workload_daily
from ledgerlens.plans.jobs import DEFAULT_AS_OF, write_outputs
from ledgerlens.sources.schemas import TRANSACTIONS
from ledgerlens.sources.sinks import publish, read_published
from ledgerlens.sources.tables import load
from ledgerlens.sources.workspace import fresh_dir, materialize

CHECKED = StructType([*TRANSACTIONS.fields, StructField("failed_rules", ArrayType(StringType())), StructField("held", IntegerType())])


def partner_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every partner version with the payments earned while it was in force.

    Writes ``partner_history``, the versions with every partner column, and ``uncredited_payments``, those
    that no version was in force for.
    """
    out = out_dir or fresh_dir(spark, "partner_history")
    publish(history.version_history(load(spark, data_dir, "partners"), "partner_id", "updated_at"), f"{out}/partner_history")
    versions = read_published(spark, f"{out}/partner_history")
    latest = materialize(current_transactions(load(spark, data_dir, "transactions")), "latest_payments")
    placed = materialize(history.in_force(latest, versions, "partner_id", "transaction_date"), "placed_payments")
    publish(placed.where(F.col("valid_from").isNull()).drop("valid_from"), f"{out}/uncredited_payments")
    return history.credited(versions, placed, "partner_id", "incentive_amount").select(
        "partner_id", "valid_from", "valid_to", "is_current", "partner_tier", "active_flag", "payment_count", "total_incentive")


def settlement_cause_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The cause of every late pending payment; writes ``causes_by_program``, their number per program and cause."""
    causes = materialize(
        payments.settlement_causes(load(spark, data_dir, "transactions"), load(spark, data_dir, "partners"), resolve_as_of(as_of)),
        "settlement_causes")
    write_outputs({"causes_by_program": causes.groupBy("program_code", "cause").agg(F.count("*").alias("payment_count"))},
                  out_dir or fresh_dir(spark, "settlement_cause"))
    return causes


def quality_gate_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Check every payment, publish those that pass and quarantine the rest; one row per failed rule is returned.

    Both tables are parts of one published version, so readers always find a payment in exactly one of
    them, and a rerun replaces both at once. Read them with ``passed_payments`` and ``held_payments``.
    """
    out = out_dir or fresh_dir(spark, "quality_gate")
    latest = materialize(current_transactions(load(spark, data_dir, "transactions")), "latest_payments")
    checked = payments.failed_rules(latest, load(spark, data_dir, "partners"), resolve_as_of(as_of))
    publish(checked.withColumn("held", (F.size("failed_rules") > 0).cast("int")), f"{out}/payments", ["held"])
    return held_payments(spark, out).select("transaction_id", F.explode("failed_rules").alias("failed_rule"), "loaded_at")


def passed_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The payments that passed every rule in the last run of the gate."""
    return read_published(spark, f"{out_dir}/payments", CHECKED).where("held = 0").drop("held", "failed_rules")


def held_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The payments held back by the last run of the gate, with ``failed_rules``."""
    return read_published(spark, f"{out_dir}/payments", CHECKED).where("held = 1").drop("held")


def duplicate_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible double payments among those loaded and those keyed in by hand."""
    return payments.duplicate_payment_candidates(load(spark, data_dir, "transactions"), load(spark, data_dir, "manual_payments"))


def team_workload_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cases in progress, opened and later breached per day and support team."""
    return _team_workload_daily(load(spark, data_dir, "cases"), as_of)
