"""Current-state tables built from versioned arrivals: latest row per key, and merges.

"Latest per key" is an aggregate, not a window: ``max(struct(version_col, ...))`` merges
map-side, so a key with very many versions never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_SLA_HOURS

CRITICAL_TRANSACTION_FIELDS: Sequence[str] = (
    "partner_id", "transaction_date", "incentive_amount", "program_code", "status",
)


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``; ties pick the greatest row."""
    others = [c for c in df.columns if c not in (key, version_col)]
    latest = df.groupBy(key).agg(F.max(F.struct(version_col, *others)).alias("_r"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns])


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows sharing ``key`` (identical copies) to one, deterministically."""
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.max(F.struct(*others)).alias("_r"))
    return kept.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns])


def current_transactions(arrivals: DataFrame) -> DataFrame:
    """Latest version of each payment by ``loaded_at``; values kept as stored."""
    return latest_per_key(arrivals, "transaction_id", "loaded_at")


def merge_versions(existing: DataFrame, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Upsert ``batch`` into ``existing``: new keys are inserted, a later version replaces an
    earlier one, an older version never wins. Applying the same batch twice changes nothing."""
    return latest_per_key(existing.unionByName(batch), key, version_col)


def current_partners(partners: DataFrame) -> DataFrame:
    """One current row per partner id, the latest by ``updated_at``."""
    return latest_per_key(partners, "partner_id", "updated_at")


def missing_critical(df: DataFrame, fields: Sequence[str] = CRITICAL_TRANSACTION_FIELDS) -> DataFrame:
    """Rows with a NULL in any of ``fields``."""
    cond = None
    for f in fields:
        cond = F.col(f).isNull() if cond is None else cond | F.col(f).isNull()
    return df.where(cond)


def distinct_cases(cases: DataFrame) -> DataFrame:
    """One row per case id; rows sharing an id are copies."""
    return one_row_per_key(cases, "case_id")


def unmapped_priority(cases: DataFrame, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Cases whose priority has no SLA threshold (NULL, unknown or mis-cased)."""
    return cases.where(~F.coalesce(F.col("priority").isin(list(sla_hours)), F.lit(False)))
