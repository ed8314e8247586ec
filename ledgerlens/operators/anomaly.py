"""Amount outliers by z-score.

Two operators stay separate because they differ on purpose: ``group_zscore_outliers`` scores the
last day against each program's three-month baseline and tests the unrounded z; the whole-table
``zscore_anomalies`` rounds z to 2 decimals (NumPy style) before testing it. Both use the sample
deviation and include the scored rows in the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_before, months_before, ts_literal
from ledgerlens.functions.numeric import finite_double, round_half_even

DEFAULT_AS_OF = "2025-06-30 12:00:00"


def group_zscore_outliers(txn: DataFrame, as_of=DEFAULT_AS_OF, by: str = "program_code",
                          baseline_months: int = 3, days: int = 1, threshold: float = 3) -> DataFrame:
    """Last-day rows more than ``threshold`` sample deviations from their group's baseline mean.

    The baseline is one row per group, so the scored rows join it without being shuffled by
    the (few, skewed) group keys once the planner sees its size.
    """
    amount = finite_double(F.col("incentive_amount"))
    stats = (
        txn.where((F.col("transaction_date") >= ts_literal(months_before(as_of, baseline_months)))
                  & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.avg(amount).alias("avg_amount"), F.stddev_samp(amount).alias("std_amount"))
        .where(F.col("std_amount") != 0)
    )
    scored = txn.where(
        (F.col("transaction_date") >= ts_literal(days_before(as_of, days)))
        & F.col(by).isNotNull()
        & F.col("incentive_amount").isNotNull()
    ).select("transaction_id", "partner_id", by, "incentive_amount")
    z = (finite_double(F.col("incentive_amount")) - F.col("avg_amount")) / F.col("std_amount")
    return (
        scored.join(stats, by, "inner")
        .withColumn("_z", z)
        .where(F.abs(F.col("_z")) > F.lit(float(threshold)))
        .orderBy(F.abs(F.col("_z")).desc())
        .select("transaction_id", "partner_id", by, "incentive_amount", "avg_amount", "std_amount",
                F.round(F.col("_z"), 2).alias("z_score"))
    )


def amount_stats(df: DataFrame, column: str = "incentive_amount") -> DataFrame:
    """One row: mean, sample deviation and count of the non-NULL values."""
    v = finite_double(F.col(column))
    return df.agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_std"), F.count(v).alias("_n"))


def _scored(df: DataFrame, column: str) -> DataFrame:
    """Rows with a known value and their z-score rounded to 2 decimals (NumPy style).

    The statistics are a single row, so broadcasting them is bounded whatever the table size.
    """
    z = (finite_double(F.col(column)) - F.col("_mean")) / F.col("_std")
    return (
        df.where(finite_double(F.col(column)).isNotNull())
        .crossJoin(F.broadcast(amount_stats(df, column)))
        .where(F.col("_std").isNotNull() & (F.col("_std") != 0))
        .withColumn("z_score", round_half_even(z, 2))
    )


def zscore_anomalies(df: DataFrame, column: str = "incentive_amount", threshold: float = 3.0) -> DataFrame:
    """Rows whose rounded whole-table z-score exceeds ``threshold`` in absolute value."""
    return (
        _scored(df, column)
        .where(F.abs(F.col("z_score")) > F.lit(float(threshold)))
        .select("transaction_id", "partner_id", "program_code", column, "z_score", "status")
    )


def anomaly_summary(df: DataFrame, column: str = "incentive_amount", threshold: float = 3.0) -> DataFrame:
    """One row: rounded mean and deviation, and how many rows ``zscore_anomalies`` flags."""
    stats = amount_stats(df, column)
    flagged = _scored(df, column).agg(
        F.count_if(F.abs(F.col("z_score")) > F.lit(float(threshold))).alias("anomaly_count")
    )
    return stats.crossJoin(flagged).select(
        round_half_even(F.col("_mean"), 2).alias("mean_value"),
        round_half_even(F.col("_std"), 2).alias("std_value"),
        "anomaly_count",
    )
