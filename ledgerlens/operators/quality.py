"""Data-quality checks: NULLs, duplicates, orphans, status values, volume and profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_literal, days_before, midnight_of, ts_literal
from ledgerlens.functions.numeric import null_count, null_sum, percent_half_even, percent_half_up

DEFAULT_AS_OF = "2025-06-30 12:00:00"

# Critical transaction fields and the names their NULL counts are reported under.
CRITICAL_FIELDS: Mapping[str, str] = {
    "partner_id": "null_partner_id",
    "transaction_date": "null_txn_date",
    "incentive_amount": "null_amount",
    "program_code": "null_program_code",
    "status": "null_status",
}


def _today(txn: DataFrame, as_of) -> DataFrame:
    """Rows at or after midnight of ``as_of``'s date; later days count too."""
    return txn.where(F.col("transaction_date") >= ts_literal(midnight_of(as_of)))


def null_check(txn: DataFrame, as_of=DEFAULT_AS_OF, columns: Mapping[str, str] = CRITICAL_FIELDS,
               table_name: str = "transactions") -> DataFrame:
    """One check row counting NULLs in today's critical fields.

    The counts are SQL sums, so they are NULL rather than 0 when there are no rows today.
    """
    return _today(txn, as_of).agg(
        F.lit("NULL_CHECK").alias("check_type"),
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        *[null_sum(F.col(src)).alias(dst) for src, dst in columns.items()],
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("transaction_id", "partner_id", "transaction_date")) -> DataFrame:
    """Key combinations seen more than once in the whole table, most frequent first."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc())
    )


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Row values occurring more than once across every column, with their number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a NULL key matches a NULL key)."""
    wanted = keys.select(F.col(key).alias("_wanted"))
    return df.join(wanted, df[key].eqNullSafe(wanted["_wanted"]), "left_semi")


def source_duplicate_keys(source: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Ids delivered more than once, and whether the copies disagree on amount or load date.

    Repeated ids are found first with a plain count; the distinct counts (which copy each row
    once per counted column) run only on their rows.
    """
    repeated = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    rows = rows_of_keys(source.select(key, "incentive_amount", "load_date"), repeated, key)
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        F.count_distinct("incentive_amount").alias("distinct_amounts"),
        F.count_distinct("load_date").alias("distinct_load_dates"),
    )


def known_keys(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension; repeats are combined before the shuffle."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def orphans(rows: DataFrame, dim: DataFrame, key: str = "partner_id") -> DataFrame:
    """Rows whose ``key`` equals no dimension key exactly; a NULL key is always an orphan."""
    return rows.join(known_keys(dim, key), key, "left_anti")


def orphan_records(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Rows of the last ``days`` x 24 hours with no partner record."""
    recent = txn.where(F.col("transaction_date") >= ts_literal(days_before(as_of, days))).select(
        "transaction_id", "partner_id", "transaction_date", "incentive_amount"
    )
    return orphans(recent, partners).select("transaction_id", "partner_id", "transaction_date", "incentive_amount")


def source_orphan_records(source: DataFrame, partners: DataFrame, run_date="2025-06-30") -> DataFrame:
    """Source-side rows loaded on ``run_date`` whose partner id has no partner record."""
    today = source.where(F.col("load_date") == date_literal(run_date)).select(
        "transaction_id", "partner_id", "program_code", "incentive_amount", "load_date"
    )
    return orphans(today, partners).select("transaction_id", "partner_id", "program_code", "incentive_amount", "load_date")


def _with_share(counts: DataFrame, count_col: str, share_col: str, share) -> DataFrame:
    """Attach each group's share of the total. The total is a one-row aggregate of the
    already-aggregated groups, read from the same shuffle, so the raw rows are read once."""
    total = counts.agg(F.sum(count_col).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).withColumn(share_col, share(F.col(count_col), F.col("_total"))).drop("_total")


def status_distribution(txn: DataFrame, as_of=DEFAULT_AS_OF, column: str = "status") -> DataFrame:
    """Today's count and share per status as stored, NULL included, largest first."""
    counts = _today(txn, as_of).groupBy(column).agg(F.count(F.lit(1)).alias("record_count"))
    shared = _with_share(counts, "record_count", "pct_of_total", lambda n, t: percent_half_up(n, t, 2))
    return shared.select(column, "record_count", "pct_of_total").orderBy(F.col("record_count").desc())


def status_mix(df: DataFrame, column: str = "status") -> DataFrame:
    """Whole-table share per non-NULL status, NumPy rounding to 1 decimal, largest first."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("record_count"))
    shared = _with_share(counts, "record_count", "pct", lambda n, t: percent_half_even(n, t, 1))
    return shared.select(column, "record_count", "pct").orderBy(F.col("record_count").desc())


def daily_volume_trend(txn: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Daily count and amount with the change from the previous day that has rows.

    The lag runs over the per-day aggregate, one row per calendar day, never over raw rows.
    """
    daily = (
        txn.where(F.col("transaction_date") >= ts_literal(days_before(as_of, days)))
        .groupBy(F.col("transaction_date").cast("date").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.sum("incentive_amount").alias("total_incentive_amount"))
    )
    prev = F.lag("record_count", 1).over(Window.orderBy("load_date"))
    return (
        daily.withColumn("prev_day_count", prev)
        .withColumn("day_over_day_change", F.col("record_count") - F.col("prev_day_count"))
        .orderBy(F.col("load_date").desc())
    )


def daily_null_rates(txn: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Per day of the window, rows and NULL counts of the critical fields."""
    fields = {"partner_id": "null_partner_id", "incentive_amount": "null_amount",
              "program_code": "null_program_code", "status": "null_status"}
    return (
        txn.where(F.col("transaction_date") >= ts_literal(days_before(as_of, days)))
        .groupBy(F.col("transaction_date").cast("date").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("total_records"),
             *[null_count(F.col(src)).alias(dst) for src, dst in fields.items()])
    )


def null_profile(df: DataFrame, keep_position: bool = False) -> DataFrame:
    """NULL count and share of each column that has NULLs, in schema order.

    One aggregate pass computes every column's count; the one-row result is turned into rows.
    ``keep_position`` keeps the column's schema position as ``_pos`` for later ordering.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[null_count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    rows = counts.select(F.col("_total").alias("total_records"), F.explode(entries).alias("e"))
    out = (
        rows.where(F.col("e.null_count") > 0)
        .select(
            F.col("e.pos").alias("_pos"),
            F.col("e.column_name").alias("column_name"),
            F.col("e.null_count").alias("null_count"),
            percent_half_even(F.col("e.null_count"), F.col("total_records"), 2).alias("null_pct"),
            "total_records",
        )
        .orderBy("_pos")
    )
    return out if keep_position else out.drop("_pos")


def category_counts(df: DataFrame, column: str | None = None) -> DataFrame:
    """Frequency of ``program_code`` if present, else ``case_type``; NULL dropped; largest first."""
    if column is None:
        column = "program_code" if "program_code" in df.columns else "case_type"
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("category"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc())
    )


def transaction_revisions(txn: DataFrame, key: str = "transaction_id", version_col: str = "loaded_at") -> DataFrame:
    """Ids that arrived in more than one version, and what the versions changed.

    ``versions`` counts distinct ``loaded_at`` values (exact repeats are one version); the
    distinct counts show whether status, amount or partner moved between versions.

    An id has several versions exactly when its earliest and latest ``loaded_at`` differ, so
    those ids are found first with a plain min/max aggregate, and the distinct counts (which
    copy each row once per counted column) run only on the rows of revised ids.
    """
    revised = (
        txn.groupBy(key)
        .agg(F.min(version_col).alias("_first"), F.max(version_col).alias("_last"))
        .where(F.col("_first") < F.col("_last"))
        .select(key)
    )
    rows = rows_of_keys(txn.select(key, version_col, "status", "incentive_amount", "partner_id"), revised, key)
    return rows.groupBy(key).agg(
        F.count_distinct(version_col).alias("versions"),
        F.count_distinct("status").alias("distinct_statuses"),
        F.count_distinct("incentive_amount").alias("distinct_amounts"),
        F.count_distinct("partner_id").alias("distinct_partners"),
        F.min(version_col).alias("first_loaded_at"),
        F.max(version_col).alias("last_loaded_at"),
    )
