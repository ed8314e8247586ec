"""Source-to-target reconciliation: summaries, record breaks, phantoms and the audit log.

Only the driving side is restricted to the run date; the other side is searched over its whole
history. To keep that affordable the whole-history side is first cut down to the ids the
driving side actually holds (a semi join, which the planner broadcasts when the day's ids are
small), and repeated rows are counted rather than paired one by one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_literal, resolve_date
from ledgerlens.functions.numeric import percent_half_up
from ledgerlens.sources.schemas import RECON_AUDIT_LOG
from ledgerlens.sources.sinks import append_partitioned

DEFAULT_RUN_DATE = "2025-06-30"
MONEY_TOTAL = "decimal(28,2)"
SUMMARY_COLUMNS = ["source_count", "target_count", "count_variance", "source_total",
                   "target_total", "amount_variance", "reconciliation_status"]


def side_totals(df: DataFrame, date_col: str, key: str) -> DataFrame:
    """One side's rows aggregated per (date, key): row count and amount total."""
    return df.groupBy(F.col(date_col).alias("run_date"), F.col(key).alias(key)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.round(F.sum("incentive_amount"), 2).cast(MONEY_TOTAL).alias("amount_total"),
    )


def pair_sides(source_totals: DataFrame, target_totals: DataFrame, key: str) -> DataFrame:
    """Pair per-(date, key) totals of the two sides and label each pair's outcome.

    Keys pair only when equal and non-NULL; a NULL key on both sides gives two rows, and the
    target-side one is labelled MISSING_IN_TARGET because that test comes first. A missing
    side leaves NULL variances.
    """
    s = source_totals.select(F.col("run_date"), F.col(key).alias("s_key"),
                             F.col("row_count").alias("s_count"), F.col("amount_total").alias("s_total"))
    t = target_totals.select(F.col("run_date").alias("t_run_date"), F.col(key).alias("t_key"),
                             F.col("row_count").alias("t_count"), F.col("amount_total").alias("t_total"))
    joined = s.join(t, (F.col("run_date") == F.col("t_run_date")) & (F.col("s_key") == F.col("t_key")), "full_outer")
    status = (
        F.when((F.col("s_count") == F.col("t_count")) & (F.col("s_total") == F.col("t_total")), F.lit("MATCHED"))
        .when(F.col("t_key").isNull(), F.lit("MISSING_IN_TARGET"))
        .when(F.col("s_key").isNull(), F.lit("MISSING_IN_SOURCE"))
        .otherwise(F.lit("VARIANCE"))
    )
    return joined.select(
        F.coalesce(F.col("run_date"), F.col("t_run_date")).alias("run_date"),
        F.coalesce(F.col("s_key"), F.col("t_key")).alias(key),
        F.col("s_count").alias("source_count"),
        F.col("t_count").alias("target_count"),
        (F.col("s_count") - F.col("t_count")).alias("count_variance"),
        F.col("s_total").alias("source_total"),
        F.col("t_total").alias("target_total"),
        (F.col("s_total") - F.col("t_total")).cast(MONEY_TOTAL).alias("amount_variance"),
        status.alias("reconciliation_status"),
    )


def reconcile_by_date(source: DataFrame, target: DataFrame, key: str = "program_code",
                      source_date: str = "load_date", target_date: str = "report_date") -> DataFrame:
    """Per (date, key): counts and totals on each side, variances and the outcome label.

    Each side is aggregated before the join, so the full outer join sees one row per date and
    key whatever the number of raw rows.
    """
    return pair_sides(side_totals(source, source_date, key), side_totals(target, target_date, key), key)


def _order_summary(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("reconciliation_status").asc(), F.abs(F.col("amount_variance")).desc_nulls_last())


def recon_summary(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE,
                  by: str = "program_code") -> DataFrame:
    """Today's per-``by`` reconciliation, labels first, then largest absolute variance."""
    d = date_literal(run_date)
    summary = reconcile_by_date(source.where(F.col("load_date") == d), target.where(F.col("report_date") == d), by)
    return _order_summary(summary.drop("run_date"))


def recon_summary_by_partner(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Today's reconciliation per partner; partner aggregates make the hot partner one row."""
    return recon_summary(source, target, run_date, by="partner_id")


def month_bounds(month) -> tuple[date, date]:
    """First and last day of the calendar month holding ``month`` (a date or 'YYYY-MM')."""
    text = str(month)
    first = resolve_date(text + "-01" if len(text) == 7 else text).replace(day=1)
    nxt = first.replace(year=first.year + 1, month=1) if first.month == 12 else first.replace(month=first.month + 1)
    return first, date.fromordinal(nxt.toordinal() - 1)


def month_end_recon(source: DataFrame, target: DataFrame, month="2025-06", by: str = "program_code") -> DataFrame:
    """Reconcile a whole calendar month per ``by``: each side's rows dated inside the month."""
    first, last = month_bounds(month)
    lo, hi = date_literal(first), date_literal(last)
    s = source.where(F.col("load_date").between(lo, hi)).withColumn("_month", F.lit(first))
    t = target.where(F.col("report_date").between(lo, hi)).withColumn("_month", F.lit(first))
    summary = reconcile_by_date(s, t, by, source_date="_month", target_date="_month")
    return _order_summary(summary.drop("run_date"))


def _relevant(history: DataFrame, driving_ids: DataFrame, key: str) -> DataFrame:
    """Rows of the whole-history side whose id the driving side holds."""
    return history.join(driving_ids, key, "left_semi")


def _repeat_rows(df: DataFrame, copies: Column, chunk: int = 4096) -> DataFrame:
    """Emit each row ``copies`` times in bounded pieces: no single array grows with the count."""
    pieces = F.sequence(F.lit(0), ((copies - 1) / F.lit(chunk)).cast("bigint"))
    staged = df.withColumn("_copies", copies).withColumn("_piece", F.explode(pieces))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_copies") - F.col("_piece") * F.lit(chunk))
    return staged.withColumn("_one", F.explode(F.array_repeat(F.lit(1), size.cast("int")))).drop(
        "_copies", "_piece", "_one"
    )


def recon_record_breaks(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE,
                        key: str = "transaction_id") -> DataFrame:
    """Today's source rows missing from the target or differing in amount or status.

    Each source row pairs with every target row of the same id, from any date. A value
    against a NULL is no break. Pairs are formed between distinct value combinations with
    their multiplicities, then expanded back, so a heavily repeated id costs one comparison.
    """
    today = source.where(F.col("load_date") == date_literal(run_date))
    src = today.groupBy(key, "partner_id", "program_code", "incentive_amount", "status").agg(
        F.count(F.lit(1)).alias("_ns")
    )
    tgt = (
        _relevant(target.select(key, "incentive_amount", "status"), today.select(key).distinct(), key)
        .groupBy(key, F.col("incentive_amount").alias("target_amount"), F.col("status").alias("target_status"))
        .agg(F.count(F.lit(1)).alias("_nt"))
    )
    pairs = src.join(tgt, key, "left")
    sa, ta = F.col("incentive_amount"), F.col("target_amount")
    break_type = (
        F.when(F.col("_nt").isNull(), F.lit("NOT_IN_TARGET"))
        .when(sa != ta, F.lit("AMOUNT_MISMATCH"))
        .when(F.col("status") != F.col("target_status"), F.lit("STATUS_MISMATCH"))
    )
    breaks = pairs.withColumn("break_type", break_type).where(F.col("break_type").isNotNull())
    rows = _repeat_rows(breaks, F.col("_ns") * F.coalesce(F.col("_nt"), F.lit(1)))
    return (
        rows.select(
            key, "partner_id", "program_code",
            sa.alias("source_amount"), ta.alias("target_amount"),
            (sa - ta).alias("amount_difference"),
            F.col("status").alias("source_status"), "target_status", "break_type",
        )
        .orderBy(F.col("break_type").asc(),
                 F.abs(F.col("source_amount") - F.coalesce(F.col("target_amount"), F.lit(0))).desc())
    )


def recon_status_matrix(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE,
                        key: str = "transaction_id") -> DataFrame:
    """Pairs of today's source rows and same-id target rows, counted by the two statuses."""
    today = source.where(F.col("load_date") == date_literal(run_date))
    src = today.groupBy(key, F.col("status").alias("source_status")).agg(F.count(F.lit(1)).alias("_ns"))
    tgt = (
        _relevant(target.select(key, "status"), today.select(key).distinct(), key)
        .groupBy(key, F.col("status").alias("target_status"))
        .agg(F.count(F.lit(1)).alias("_nt"))
    )
    pairs = src.join(tgt, key, "left")
    return pairs.groupBy(
        "source_status", "target_status", F.col("_nt").isNotNull().alias("matched")
    ).agg(F.sum(F.col("_ns") * F.coalesce(F.col("_nt"), F.lit(1))).cast("bigint").alias("pair_count"))


def recon_phantoms(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE,
                   key: str = "transaction_id") -> DataFrame:
    """Today's target rows whose id appears nowhere in the source, on any date."""
    today = target.where(F.col("report_date") == date_literal(run_date)).select(
        key, "partner_id", "program_code", "incentive_amount", "report_date"
    )
    seen = _relevant(source.select(key), today.select(key).distinct(), key).distinct()
    return today.join(seen, key, "left_anti").select(
        key, "partner_id", "program_code", "incentive_amount", "report_date",
        F.lit("PHANTOM_IN_TARGET").alias("issue_type"),
    )


def stamp_run_date(summary: DataFrame, run_date) -> DataFrame:
    """Summary rows with ``run_date`` first, in the audit log's column order."""
    return summary.select(
        date_literal(run_date).alias("run_date"), "program_code", *SUMMARY_COLUMNS
    )


def recon_audit_append(summary: DataFrame, run_date, destination: str) -> DataFrame:
    """Append the stamped summary to the audit log at ``destination`` and return the whole log.

    The log is append-only and partitioned by ``run_date``; a rerun appends its rows again.
    """
    append_partitioned(stamp_run_date(summary, run_date), destination, ["run_date"])
    return read_audit_log(summary.sparkSession, destination)


def read_audit_log(spark, destination: str) -> DataFrame:
    return spark.read.schema(RECON_AUDIT_LOG).parquet(destination).select(*RECON_AUDIT_LOG.fieldNames())


def recon_break_aging(source: DataFrame, target: DataFrame, run_date=DEFAULT_RUN_DATE, grace_days: int = 1,
                      key: str = "transaction_id") -> DataFrame:
    """Per source load date up to ``run_date``: how many rows reached the target the same day,
    one day later or later still, and how many have no copy yet, to tell late copies from
    lost records.

    A row's copy is the earliest target row of the same id reported on or before ``run_date``;
    one dated on or before the load date counts as same day. NULL ids never match. A date with
    open rows is AWAITING_COPY while it is at most ``grace_days`` old, then LOST; with none it
    is CLEAR. Source rows are counted per (id, load date) and the target is reduced to one row
    per id before the join, so a heavily repeated id is one row on each side.
    """
    d = date_literal(run_date)
    src = source.where(F.col("load_date") <= d).groupBy(key, "load_date").agg(F.count(F.lit(1)).alias("_n"))
    first = target.where(F.col("report_date") <= d).groupBy(key).agg(F.min("report_date").alias("_first"))
    lag = F.datediff(F.col("_first"), F.col("load_date"))
    n = F.col("_n")
    per_day = src.join(first, key, "left").groupBy("load_date").agg(
        F.sum(n).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(F.when(lag <= 0, n)), F.lit(0)).cast("bigint").alias("copied_same_day"),
        F.coalesce(F.sum(F.when(lag == 1, n)), F.lit(0)).cast("bigint").alias("copied_next_day"),
        F.coalesce(F.sum(F.when(lag >= 2, n)), F.lit(0)).cast("bigint").alias("copied_later"),
        F.coalesce(F.sum(F.when(F.col("_first").isNull(), n)), F.lit(0)).cast("bigint").alias("still_missing"),
        F.max(lag).alias("max_copy_lag_days"),
    )
    age = F.datediff(d, F.col("load_date"))
    state = (
        F.when(F.col("still_missing") == 0, F.lit("CLEAR"))
        .when(age <= F.lit(grace_days), F.lit("AWAITING_COPY"))
        .otherwise(F.lit("LOST"))
    )
    return per_day.select(
        "load_date", "source_rows", "copied_same_day", "copied_next_day", "copied_later", "still_missing",
        percent_half_up(F.col("still_missing"), F.col("source_rows"), 2).alias("missing_pct"),
        "max_copy_lag_days", age.alias("age_days"), state.alias("break_state"),
    ).orderBy(F.col("load_date").desc())


def recon_health_by_program(source: DataFrame, target: DataFrame, first="2025-06-01", last="2025-06-30",
                            key: str = "program_code") -> DataFrame:
    """Per program over the run dates ``first`` to ``last``: on how many dates its totals matched,
    differed or had a side missing, the total absolute amount variance and the worst date, to
    show which programs reconcile badly over a period rather than on one day.

    Each (date, program) is labelled as ``recon_summary`` labels it; only dates with rows on
    either side count. NULL programs never pair, so their group holds one result per side and
    date. The worst date has the largest absolute amount variance; ties, and a group whose
    variances are all unknown, go to the latest date. Both sides are aggregated per (date,
    program) before the join, so the daily pairs are few whatever the number of rows.
    """
    lo, hi = date_literal(first), date_literal(last)
    daily = reconcile_by_date(source.where(F.col("load_date").between(lo, hi)),
                              target.where(F.col("report_date").between(lo, hi)), key)
    status = F.col("reconciliation_status")
    variance = F.abs(F.col("amount_variance"))
    agg = daily.groupBy(key).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(status == "MATCHED").alias("matched"),
        F.count_if(status == "VARIANCE").alias("variance"),
        F.count_if(status == "MISSING_IN_TARGET").alias("missing_in_target"),
        F.count_if(status == "MISSING_IN_SOURCE").alias("missing_in_source"),
        F.sum(variance).cast(MONEY_TOTAL).alias("total_abs_amount_variance"),
        F.max(F.struct(variance.alias("v"), F.col("run_date").alias("d"))).alias("_worst"),
    )
    return agg.select(
        key, "results", "matched", "variance", "missing_in_target", "missing_in_source",
        percent_half_up(F.col("matched"), F.col("results"), 2).alias("matched_pct"),
        "total_abs_amount_variance",
        F.col("_worst.d").alias("worst_date"),
        F.col("_worst.v").cast(MONEY_TOTAL).alias("worst_abs_amount_variance"),
    ).orderBy(F.col("matched_pct").asc(), F.col(key).asc_nulls_last())
