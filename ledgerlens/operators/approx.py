"""Approximate aggregates for dashboards over very large windows.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) merge map-side,
so each group's state stays a fixed size however many rows or partners it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_boundaries_crossed, ts_literal, years_before

DEFAULT_AS_OF = "2025-06-30 12:00:00"


def approx_active_partners(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2, rsd: float = 0.01) -> DataFrame:
    """Per (program, year, month): exact row count and HyperLogLog++ distinct partners."""
    ts = F.col("transaction_date")
    return (
        txn.where(ts >= ts_literal(years_before(as_of, years)))
        .groupBy("program_code", F.year(ts).alias("txn_year"), F.month(ts).alias("txn_month"))
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.approx_count_distinct("partner_id", rsd).alias("approx_active_partners"))
    )


def grouped_quantiles(df: DataFrame, by: str, values: str, probs: Sequence[float], names: Sequence[str],
                      accuracy: int = 10_000) -> DataFrame:
    """Per ``by``: exact count of non-NULL values and approximate quantiles (rank error 1/accuracy)."""
    rows = df.where(F.col(values).isNotNull())
    q = F.percentile_approx(values, list(probs), accuracy).alias("_q")
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q)
    return agg.select(by, "n", *[F.col("_q").getItem(i).cast("int").alias(n) for i, n in enumerate(names)])


def approx_settlement_gap_quantiles(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2,
                                    accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile day gap per program over the window."""
    gaps = txn.where(F.col("transaction_date") >= ts_literal(years_before(as_of, years))).select(
        "program_code", day_boundaries_crossed(F.col("transaction_date"), F.col("settlement_date")).alias("gap")
    )
    return grouped_quantiles(gaps, "program_code", "gap", (0.5, 0.9, 0.99), ("p50", "p90", "p99"), accuracy)


def approx_resolution_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile resolution hours per non-NULL priority."""
    rows = cases.where(F.col("priority").isNotNull()).select("priority", "resolution_hours")
    return grouped_quantiles(rows, "priority", "resolution_hours", (0.5, 0.9), ("p50", "p90"), accuracy)


def approx_heavy_partners(txn: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Partners holding at least ``min_share`` percent of all rows, with their share.

    Per-partner counts are combined map-side. The grand total (NULL partners included) is a one-row
    aggregate that reads the column a second time.
    """
    counts = txn.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    share = F.col("_n").cast("double") * F.lit(100.0) / F.col("_total").cast("double")
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("partner_id").isNotNull())
        .select("partner_id", share.alias("approx_share"))
        .where(F.col("approx_share") >= F.lit(float(min_share)))
    )
