"""Full version histories, and the version that was in force at a given time.

A history has one row per version with the time from which it holds, ``valid_from``, and the time from
which the next one does, ``valid_to``. ``in_force`` finds the version for each fact. It joins by key and
calendar month, so the facts of a key that holds very many of them are dealt to as many places as they
have months, and a fact meets only the versions of its own month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_history(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """All columns of ``df`` but ``version_col``, with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows equal in ``key`` and ``version_col`` are copies and count once. The latest version of a key is
    current and has no ``valid_to``. Rows without a key or a version time are left out.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    versions = df.where(F.col(key).isNotNull() & F.col(version_col).isNotNull()) \
        .groupBy(key, F.col(version_col).alias("valid_from")).agg(F.max(F.struct(*others)).alias("_r"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *[F.col(f"_r.{c}").alias(c) for c in others])


def _month(ts: Column) -> Column:
    return (F.year(ts) * 12 + F.month(ts)).cast("int")


def in_force(facts: DataFrame, history: DataFrame, key: str, at: str) -> DataFrame:
    """``facts`` with ``valid_from``, the start of the version of their key that held at the time ``at``.

    It is NULL for a fact without a key, a time, a known key or a version as early as that. Keys are
    compared exactly. Every fact appears once.
    """
    span = facts.agg(F.min(_month(F.col(at))).alias("_first"), F.max(_month(F.col(at))).alias("_last"))
    begin, end = F.greatest(_month(F.col("valid_from")), "_first"), F.least(F.coalesce(_month(F.col("valid_to")), "_last"), "_last")
    versions = (history.select(key, "valid_from", "valid_to").crossJoin(F.broadcast(span)).where(begin <= end)
                .select(F.col(key).alias("_key"), "valid_from", "valid_to", F.explode(F.sequence(begin, end)).alias("_month")))
    time = F.col(at)
    holds = ((F.col(key) == F.col("_key")) & (_month(time) == F.col("_month")) & (F.col("valid_from") <= time)
             & (F.col("valid_to").isNull() | (time < F.col("valid_to"))))
    return facts.join(versions, holds, "left").select(*[facts[c] for c in facts.columns], "valid_from")


def credited(history: DataFrame, facts: DataFrame, key: str, amount: str) -> DataFrame:
    """``history`` with the number of ``facts`` (from ``in_force``) of each version and their total ``amount``."""
    totals = facts.where(F.col("valid_from").isNotNull()).groupBy(key, "valid_from").agg(
        F.count("*").alias("payment_count"), F.sum(amount).cast("decimal(28,2)").alias("total_incentive"))
    return history.join(totals, [key, "valid_from"], "left").withColumn("payment_count", F.coalesce("payment_count", F.lit(0).cast("long")))
