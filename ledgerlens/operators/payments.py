"""Checks of payments in their latest version: possible double payments, validation rules, causes of delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_timestamp, day_boundaries_crossed, months_before, ts_literal
from ledgerlens.functions.numeric import finite_double
from ledgerlens.operators.current_state import CRITICAL_TRANSACTION_FIELDS, current_partners

STATUSES: Sequence[str] = ("SETTLED", "PENDING", "ERROR", "CANCELLED")
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def duplicate_payment_candidates(txn: DataFrame, manual: DataFrame) -> DataFrame:
    """Payments under different ids that share partner, program, amount and transaction day.

    Both tables are taken together. Per id the latest version counts, that of ``manual`` where both hold
    the same time. Partner ids match whatever their spaces around and the case of A to Z. A payment with
    a NULL in any of the four matches nothing.
    """
    shown = ["partner_id", "program_code", "incentive_amount", "transaction_date", "status"]
    versions = txn.select("transaction_id", "loaded_at", F.lit(0).alias("by_hand"), *shown).unionByName(
        manual.select("transaction_id", "loaded_at", F.lit(1).alias("by_hand"), *shown))
    latest = versions.groupBy("transaction_id").agg(F.max(F.struct("loaded_at", "by_hand", *shown)).alias("r"))
    payments = latest.select(
        "transaction_id", F.translate(F.trim("r.partner_id"), LOWER, UPPER).alias("partner_id"), "r.program_code", "r.incentive_amount",
        F.col("r.transaction_date").cast("date").alias("transaction_day"), "r.status")
    same = ["partner_id", "program_code", "incentive_amount", "transaction_day"]
    # Counting first keeps a key with very many payments from gathering in one task.
    groups = payments.groupBy(same).agg(F.count("*").alias("payment_count")).where("payment_count > 1")
    return payments.join(groups, same).select(
        "transaction_id", "partner_id", "program_code", "incentive_amount", "transaction_day", "status", "payment_count")


def settlement_causes(txn: DataFrame, partners: DataFrame, as_of, threshold_days: int = 5, months: int = 3) -> DataFrame:
    """Pending payments that settle more than ``threshold_days`` late, each with the first cause that holds.

    UNKNOWN_PARTNER, BEFORE_ELIGIBILITY, AFTER_ELIGIBILITY (by the partner's current version), LATE_SOURCE
    (its first version arrived more than ``threshold_days`` after the transaction), else PROCESSING.
    """
    shown = ["partner_id", "program_code", "incentive_amount", "transaction_date", "settlement_date", "status"]
    date = F.col("transaction_date")
    payments = (
        txn.groupBy("transaction_id").agg(F.max(F.struct("loaded_at", *shown)).alias("r"), F.min("loaded_at").alias("arrived"))
        .select("transaction_id", *[f"r.{c}" for c in shown], "arrived")
        .where((F.col("status") == "PENDING") & (date >= ts_literal(months_before(as_of, months))))
        .withColumn("days_gap", day_boundaries_crossed(date, F.col("settlement_date")))
        .where(F.col("days_gap") > threshold_days)
        .withColumn("arrival_days", day_boundaries_crossed(date, F.col("arrived"))))
    known = current_partners(partners.select("partner_id", "updated_at", "eligibility_start_date", "eligibility_end_date")) \
        .where(F.col("partner_id").isNotNull()).select("partner_id", "eligibility_start_date", "eligibility_end_date", F.lit(True).alias("known"))
    cause = (F.when(F.col("known").isNull(), "UNKNOWN_PARTNER")
             .when(date < as_timestamp(F.col("eligibility_start_date")), "BEFORE_ELIGIBILITY")
             .when(date > as_timestamp(F.col("eligibility_end_date")), "AFTER_ELIGIBILITY")
             .when(F.col("arrival_days") > threshold_days, "LATE_SOURCE").otherwise("PROCESSING"))
    return payments.join(known, "partner_id", "left").select(
        "transaction_id", "partner_id", "program_code", "incentive_amount", "days_gap", "arrival_days", cause.alias("cause"))


def amount_range(payments: DataFrame, since, deviations: float = 3) -> DataFrame:
    """Per program the mean amount of payments earned ``since`` then, and how far from it is still usual."""
    amount = finite_double(F.col("incentive_amount"))
    return payments.where((F.col("transaction_date") >= ts_literal(since)) & F.col("program_code").isNotNull()) \
        .groupBy("program_code").agg(F.avg(amount).alias("usual"), (deviations * F.stddev_samp(amount)).alias("apart")).where("apart > 0")


def failed_rules(payments: DataFrame, partners: DataFrame, as_of, months: int = 3) -> DataFrame:
    """``payments`` with ``failed_rules``, the names of the validation rules that each one fails.

    MISSING_FIELD: a critical field is NULL. ORPHAN_PARTNER: no partner has exactly this id.
    UNEXPECTED_STATUS: not exactly one of ``STATUSES``. AMOUNT_OUTLIER: more than three sample deviations
    from the mean of the program's payments of the last ``months``.
    """
    def named(rule: str, fails: Column) -> Column:
        return F.when(F.coalesce(fails, F.lit(False)), rule)

    missing = F.greatest(*[F.col(c).isNull() for c in CRITICAL_TRANSACTION_FIELDS])
    known = partners.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(F.lit(True).alias("known"))
    rules = F.array_compact(F.array(
        named("MISSING_FIELD", missing), named("ORPHAN_PARTNER", F.col("known").isNull()),
        named("UNEXPECTED_STATUS", ~F.col("status").isin(list(STATUSES))),
        named("AMOUNT_OUTLIER", F.abs(finite_double(F.col("incentive_amount")) - F.col("usual")) > F.col("apart"))))
    return (payments.join(known, "partner_id", "left").join(amount_range(payments, months_before(as_of, months)), "program_code", "left")
            .select(*[payments[c] for c in payments.columns], rules.alias("failed_rules")))
