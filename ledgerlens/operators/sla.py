"""Support-case SLA analysis: thresholds by priority, breach rates by priority, team and type.

Priorities match exactly, so 'p2' or 'P4' have no SLA and never breach. Rates are rounded the
NumPy way (halves to even) and grouped reports drop NULL group keys, as the pandas report did.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import elapsed_whole_hours, ts_literal
from ledgerlens.functions.numeric import percent_half_even, percent_half_up, round_half_even
from ledgerlens.functions.rules import DEFAULT_SLA_HOURS, is_sla_breach, sla_status, sla_threshold
from ledgerlens.operators.current_state import one_row_per_key


def sla_classify(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Every case plus its threshold and SLA_BREACH / WITHIN_SLA; case status is ignored."""
    threshold = sla_threshold(F.col("priority"), sla_hours)
    return cases.withColumn("sla_threshold", threshold).withColumn(
        "sla_status", sla_status(F.col("resolution_hours"), F.col("sla_threshold"))
    )


def _breach(sla_hours: Mapping[str, int]) -> F.Column:
    return is_sla_breach(F.col("resolution_hours"), sla_threshold(F.col("priority"), sla_hours))


def sla_breach_summary(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """One row: cases, breaches and the breach share (NULL when there are no cases)."""
    agg = cases.agg(F.count(F.lit(1)).alias("total_cases"), F.count_if(_breach(sla_hours)).alias("sla_breaches"))
    return agg.withColumn("breach_pct", percent_half_even(F.col("sla_breaches"), F.col("total_cases"), 1))


def _rates(cases: DataFrame, keys: Sequence[str], sla_hours: Mapping[str, int], with_hours: bool) -> DataFrame:
    filtered = cases
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(_breach(sla_hours)).alias("breaches")]
    if with_hours:
        aggs.append(F.avg("resolution_hours").alias("_avg_hours"))
    out = filtered.groupBy(*keys).agg(*aggs).withColumn(
        "breach_pct", percent_half_even(F.col("breaches"), F.col("total"), 1)
    )
    if with_hours:
        out = out.withColumn("avg_res_hours", round_half_even(F.col("_avg_hours"), 1)).drop("_avg_hours")
    return out


def sla_by_priority(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Per non-NULL priority as stored: cases, breaches, breach share, mean hours; by priority."""
    return _rates(cases, ["priority"], sla_hours, True).orderBy("priority")


def sla_by_team(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Per non-NULL team as stored: cases, breaches and breach share, worst first."""
    return _rates(cases, ["assigned_team"], sla_hours, False).orderBy(F.col("breach_pct").desc())


def case_type_sla(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Per (case type, priority), both non-NULL: cases, breaches, breach share, mean hours."""
    return _rates(cases, ["case_type", "priority"], sla_hours, True)


def sla_rate_by_priority(cases: DataFrame, priorities: Sequence[str] = ("P1", "P2", "P3"),
                         sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Breach share on a fixed priority axis; an absent priority gives NULL, others are dropped.

    The axis is a literal of ``len(priorities)`` rows, so broadcasting it is bounded.
    """
    spark = cases.sparkSession
    axis = spark.range(1).select(F.posexplode(F.array(*[F.lit(p) for p in priorities])).alias("_pos", "priority"))
    rates = _rates(cases.where(F.col("priority").isin(list(priorities))), ["priority"], sla_hours, False)
    return (
        F.broadcast(axis).join(rates, "priority", "left")
        .orderBy("_pos")
        .select("priority", "breach_pct")
    )


def avg_resolution_by_team(cases: DataFrame) -> DataFrame:
    """Mean resolution hours per non-NULL team, rounded to 1 decimal, by team."""
    return (
        cases.where(F.col("assigned_team").isNotNull())
        .groupBy("assigned_team")
        .agg(round_half_even(F.avg("resolution_hours"), 1).alias("avg_res_hours"))
        .orderBy("assigned_team")
    )


def sla_breach_by_customer(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Per non-NULL customer: cases, breaches, breach share and mean hours, most breaches first.

    Counts are combined map-side, so a customer holding a large share of the cases is one
    partial row per task before the shuffle.
    """
    return _rates(cases, ["customer_id"], sla_hours, True).orderBy(F.col("breaches").desc(), F.col("customer_id"))


def open_case_backlog(cases: DataFrame, as_of="2025-06-30 12:00:00",
                      sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS,
                      open_statuses: Sequence[str] = ("Open", "Escalated")) -> DataFrame:
    """Per priority and team, the cases still open at ``as_of`` and how many have already run
    past their SLA while open, to show where the backlog will turn into breaches.

    Repeated case rows count once. A case is in the backlog when it was created by ``as_of``
    and its status is one of ``open_statuses`` (exact match). Its age is whole elapsed hours
    from creation to ``as_of``; it is overdue when the age exceeds the priority's threshold
    (priorities without one are never overdue). NULL priorities and teams form their own groups.
    """
    cutoff = ts_literal(as_of)
    distinct = one_row_per_key(cases.select("case_id", "priority", "assigned_team", "created_date", "status"),
                               "case_id")
    backlog = distinct.where(F.col("status").isin(list(open_statuses)) & (F.col("created_date") <= cutoff)).select(
        "priority", "assigned_team", "status",
        elapsed_whole_hours(F.col("created_date"), cutoff).alias("age_hours"),
    )
    overdue = is_sla_breach(F.col("age_hours"), sla_threshold(F.col("priority"), sla_hours))
    agg = backlog.groupBy("priority", "assigned_team").agg(
        F.count(F.lit(1)).alias("backlog_cases"),
        F.count_if(F.col("status") == F.lit("Escalated")).alias("escalated_cases"),
        F.count_if(overdue).alias("overdue_cases"),
        F.max("age_hours").alias("oldest_age_hours"),
    )
    return agg.select(
        "priority", "assigned_team", "backlog_cases", "escalated_cases", "overdue_cases",
        percent_half_up(F.col("overdue_cases"), F.col("backlog_cases"), 2).alias("overdue_pct"),
        "oldest_age_hours",
    ).orderBy(F.col("overdue_cases").desc(), F.col("priority").asc_nulls_last(),
              F.col("assigned_team").asc_nulls_last())
