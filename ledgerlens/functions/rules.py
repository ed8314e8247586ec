"""Business rules shared by several operators: SLA thresholds, settlement tiers, labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution-time SLA in hours per case priority; other priorities have no SLA.
DEFAULT_SLA_HOURS: Mapping[str, int] = {"P1": 4, "P2": 24, "P3": 72}

# Upper bounds in days of the first three settlement tiers; anything else is the last tier.
DEFAULT_TIER_BOUNDS: Sequence[int] = (3, 7, 14)
TIER_LABELS: Sequence[str] = ("On-Time", "Slight Delay", "Delayed", "Critical Delay")


def sla_threshold(priority: Column, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> Column:
    """Threshold hours for an exactly matching priority, else NULL."""
    expr = None
    for key, hours in sla_hours.items():
        cond = priority == F.lit(key)
        expr = F.when(cond, F.lit(int(hours))) if expr is None else expr.when(cond, F.lit(int(hours)))
    return expr.cast("int")


def is_sla_breach(hours: Column, threshold: Column) -> Column:
    """True only when both are known and hours exceed the threshold."""
    return F.coalesce(hours > threshold, F.lit(False))


def sla_status(hours: Column, threshold: Column) -> Column:
    return F.when(hours > threshold, F.lit("SLA_BREACH")).otherwise(F.lit("WITHIN_SLA"))


def settlement_tier(gap_days: Column, bounds: Sequence[int] = DEFAULT_TIER_BOUNDS,
                    labels: Sequence[str] = TIER_LABELS) -> Column:
    """First tier whose bound holds; NULL gaps fall through to the last tier."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = F.when(gap_days <= F.lit(bounds[0]), F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(gap_days <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
