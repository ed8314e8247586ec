"""Tables behind dashboard panels: equal-width histograms and a few shares and means.

``histogram`` bins like ``numpy.histogram``: bins are half-open except the last, which also
holds the maximum, and a constant column is widened by 0.5 on each side. A value equal to an
edge (as computed in double precision) goes to the bin that starts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import finite_double
from ledgerlens.operators.quality import status_mix
from ledgerlens.operators.sla import avg_resolution_by_team, sla_rate_by_priority

__all__ = ["amount_histogram", "avg_resolution_by_team", "histogram", "resolution_histogram",
           "sla_rate_by_priority", "status_mix"]


def _edge(i, lo, hi, bins: int):
    """Edge ``i`` as NumPy's histogram works it out, to the last bit."""
    return F.when(i == bins, hi).otherwise(i * ((hi - lo) / F.lit(float(bins))) + lo)


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """``bins`` equal-width bins of the non-NULL values of ``column``, empty bins included.

    The range and mean are one aggregate row, broadcast to every task; values are binned
    where they lie and only the per-bin counts are shuffled.
    """
    v = finite_double(F.col(column))
    raw = df.agg(F.min(v).alias("_min"), F.max(v).alias("_max"), F.avg(v).alias("mean_value"))
    equal = F.col("_min") == F.col("_max")
    stats = F.broadcast(raw.select(
        F.when(equal, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(equal, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        "mean_value",
    ))
    lo, hi = F.col("_lo"), F.col("_hi")
    values = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).crossJoin(stats)
    x = F.col("_v")
    guess = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * F.lit(float(bins))).cast("int") + 1, F.lit(1)), F.lit(bins))
    # The guess can be off by one next to an edge; settle it against the exact edges.
    b = F.col("_b")
    settled = (
        F.when((b > 1) & (x < _edge(b - 1, lo, hi, bins)), b - 1)
        .when((b < bins) & (x >= _edge(b, lo, hi, bins)), b + 1)
        .otherwise(b)
    )
    counts = (
        values.withColumn("_b", guess).withColumn("bin", settled)
        .groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))
    )
    spark = df.sparkSession
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(stats)
    i = F.col("bin")
    return (
        axis.join(counts, "bin", "left")
        .select(
            "bin",
            _edge(i - 1, lo, hi, bins).alias("bin_lower"),
            _edge(i, lo, hi, bins).alias("bin_upper"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
            "mean_value",
        )
        .orderBy("bin")
    )


def amount_histogram(df: DataFrame, column: str = "incentive_amount", bins: int = 40) -> DataFrame:
    """Distribution of payment amounts with the mean marker."""
    return histogram(df, column, bins)


def resolution_histogram(cases: DataFrame, column: str = "resolution_hours", bins: int = 40) -> DataFrame:
    """Distribution of case resolution hours with the mean marker."""
    return histogram(cases, column, bins)
