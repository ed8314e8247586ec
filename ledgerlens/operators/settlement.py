"""Settlement-delay investigation: lag breaches, gap analysis, eligibility and upstream loads.

Two different day gaps live here on purpose. ``day_boundaries_crossed`` counts midnights, as the
SQL investigation does; ``elapsed_whole_days`` floors elapsed 24-hour days, as the profiling
report does. 23:59 -> 00:01 is 1 in the first and 0 in the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    as_timestamp,
    day_boundaries_crossed,
    days_before,
    elapsed_whole_days,
    minute_boundaries_crossed,
    months_before,
    ts_literal,
)
from ledgerlens.functions.numeric import percent_half_even, percent_half_up, round_half_even
from ledgerlens.operators.current_state import latest_per_key

DEFAULT_AS_OF = "2025-06-30 12:00:00"


def _recent(txn: DataFrame, as_of, months: int) -> DataFrame:
    """Rows on or after ``as_of`` minus ``months`` calendar months; no upper bound."""
    return txn.where(F.col("transaction_date") >= ts_literal(months_before(as_of, months)))


def _gap() -> F.Column:
    return day_boundaries_crossed(F.col("transaction_date"), F.col("settlement_date"))


def settlement_lag_breaches(txn: DataFrame, as_of=DEFAULT_AS_OF, threshold_days: int = 5,
                            months: int = 3, status: str = "PENDING") -> DataFrame:
    """Recent rows of one exact status whose settlement lags by more than ``threshold_days``."""
    return (
        _recent(txn, as_of, months)
        .where(F.col("status") == F.lit(status))
        .withColumn("days_gap", _gap())
        .where(F.col("days_gap") > F.lit(threshold_days))
        .select("transaction_id", "partner_id", "program_code", "transaction_date",
                "settlement_date", "days_gap", "incentive_amount", "status")
        .orderBy(F.col("days_gap").desc())
    )


def settlement_gap_by(txn: DataFrame, by: str, as_of=DEFAULT_AS_OF, threshold_days: int = 5,
                      months: int = 3) -> DataFrame:
    """Per ``by`` value, all statuses: rows, breaches, breach share, integer mean gap, max gap.

    The mean is the integer average of SQL (sum div count, truncated toward zero). Grouping
    runs a partial aggregate before the shuffle, so a key holding a large share of the rows
    is combined on the map side.
    """
    gap = F.col("gap")
    gaps = _recent(txn, as_of, months).select(by, _gap().alias("gap"))
    agg = gaps.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(gap > F.lit(threshold_days)).alias("breach_count"),
        F.sum(gap).alias("_gap_sum"),
        F.count(gap).alias("_gap_n"),
        F.max(gap).alias("max_gap_days"),
    )
    return _gap_figures(agg, by)


def _gap_figures(agg: DataFrame, *keys: str) -> DataFrame:
    """Share, integer mean and max from the per-group totals of ``settlement_gap_by``."""
    return agg.select(
        *keys,
        "total_transactions",
        "breach_count",
        percent_half_up(F.col("breach_count"), F.col("total_transactions"), 2).alias("breach_pct"),
        F.when(F.col("_gap_n") > 0, (F.col("_gap_sum") / F.col("_gap_n")).cast("bigint"))
        .cast("int").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def settlement_gap_by_tier(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, threshold_days: int = 5,
                           months: int = 3) -> DataFrame:
    """The program gap analysis per partner tier, taken from each partner's current version.

    Payments are first totalled per partner, so a partner holding a large share of them is one
    row, and joined to one current row per partner; the totals are then combined per tier.
    Payments whose partner is NULL, unknown or without a current tier form the NULL tier.
    ``partner_count`` counts the partner ids with recent payments. Worst share first.
    """
    gap = F.col("gap")
    per_partner = _recent(txn, as_of, months).select("partner_id", _gap().alias("gap")).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(gap > F.lit(threshold_days)).alias("_b"),
        F.sum(gap).alias("_s"),
        F.count(gap).alias("_c"),
        F.max(gap).alias("_m"),
    )
    tiers = latest_per_key(partners.select("partner_id", "updated_at", "partner_tier"), "partner_id", "updated_at")
    agg = per_partner.join(tiers.select("partner_id", "partner_tier"), "partner_id", "left").groupBy("partner_tier").agg(
        F.count("partner_id").alias("partner_count"),
        F.sum("_n").alias("total_transactions"),
        F.sum("_b").alias("breach_count"),
        F.sum("_s").alias("_gap_sum"),
        F.sum("_c").alias("_gap_n"),
        F.max("_m").alias("max_gap_days"),
    )
    return _gap_figures(agg, "partner_tier", "partner_count").orderBy(
        F.col("breach_pct").desc(), F.col("partner_tier").asc_nulls_last()
    )


def settlement_gap_by_program(txn: DataFrame, as_of=DEFAULT_AS_OF, threshold_days: int = 5,
                              months: int = 3) -> DataFrame:
    """Which programs most often settle late, worst share first."""
    return settlement_gap_by(txn, "program_code", as_of, threshold_days, months).orderBy(
        F.col("breach_pct").desc()
    )


def settlement_gap_by_partner(txn: DataFrame, as_of=DEFAULT_AS_OF, threshold_days: int = 5,
                              months: int = 3) -> DataFrame:
    """The program gap analysis per partner."""
    return settlement_gap_by(txn, "partner_id", as_of, threshold_days, months)


def top_breaching_partners(txn: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20, threshold_days: int = 5,
                           months: int = 3, status: str = "PENDING") -> DataFrame:
    """The ``k`` partners with the most lag breaches, ties by partner id; ranked 1..k."""
    breaches = (
        _recent(txn, as_of, months)
        .where((F.col("status") == F.lit(status)) & F.col("partner_id").isNotNull())
        .select("partner_id", _gap().alias("gap"))
        .where(F.col("gap") > F.lit(threshold_days))
    )
    per_partner = breaches.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("breach_count"), F.max("gap").cast("int").alias("max_days_gap")
    )
    order = [F.col("breach_count").desc(), F.col("partner_id").asc()]
    top = per_partner.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partner_id", "breach_count", "max_days_gap",
    ).orderBy("rank")


def eligibility_label(ts: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """BEFORE_ELIGIBILITY / AFTER_ELIGIBILITY / IN_SCOPE for a timestamp against DATE bounds.

    Bounds are compared at midnight, so any time on the last eligible day is already after it.
    Unknown bounds fall through to IN_SCOPE.
    """
    return (
        F.when(ts < as_timestamp(start), F.lit("BEFORE_ELIGIBILITY"))
        .when(ts > as_timestamp(end), F.lit("AFTER_ELIGIBILITY"))
        .otherwise(F.lit("IN_SCOPE"))
    )


def eligibility_check(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                      status: str = "PENDING") -> DataFrame:
    """Label recent rows against every matching partner row's eligibility range.

    Bounds are DATEs compared at midnight, so any time on the last eligible day is already
    after it. Unknown bounds fall through to IN_SCOPE. ``active_flag`` is not consulted.
    """
    recent = _recent(txn, as_of, months).where(F.col("status") == F.lit(status)).select(
        "transaction_id", "partner_id", "transaction_date"
    )
    ranges = partners.select("partner_id", "partner_name", "eligibility_start_date", "eligibility_end_date")
    joined = recent.join(ranges, "partner_id", "inner")
    label = eligibility_label(F.col("transaction_date"), F.col("eligibility_start_date"), F.col("eligibility_end_date"))
    return joined.select(
        "transaction_id", "partner_id", "partner_name", "eligibility_start_date",
        "eligibility_end_date", "transaction_date", label.alias("eligibility_status"),
    )


def eligibility_by_partner(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                           status: str = "PENDING") -> DataFrame:
    """Per partner, how many labelled rows fall before, after or inside the range."""
    # A label depends only on the day and on whether the time is past midnight. So one row for
    # each of these meets the partner table, however many payments a partner has.
    ts = F.col("transaction_date")
    days = _recent(txn, as_of, months).where(F.col("status") == F.lit(status)).groupBy(
        "partner_id", ts.cast("date").alias("day"), (ts > as_timestamp(ts.cast("date"))).alias("past_midnight")
    ).agg(F.max(ts).alias("transaction_date"), F.count(F.lit(1)).alias("payments"))
    ranges = partners.select("partner_id", "eligibility_start_date", "eligibility_end_date")
    label = eligibility_label(ts, F.col("eligibility_start_date"), F.col("eligibility_end_date"))

    def payments(status: str) -> F.Column:
        return F.sum(F.when(label == status, F.col("payments")).otherwise(0)).cast("bigint")

    return days.join(ranges, "partner_id").groupBy("partner_id").agg(
        payments("BEFORE_ELIGIBILITY").alias("before_count"),
        payments("AFTER_ELIGIBILITY").alias("after_count"),
        payments("IN_SCOPE").alias("in_scope_count"),
    )


def _load_delay() -> F.Column:
    return minute_boundaries_crossed(F.col("expected_load_time"), F.col("load_timestamp"))


def load_delays(load_log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7,
                systems: Sequence[str] = ("INCENTIVES", "SETTLEMENTS")) -> DataFrame:
    """Recent loads of the named systems with minutes from schedule to arrival, newest first."""
    return (
        load_log.where(
            (F.col("load_timestamp") >= ts_literal(days_before(as_of, days)))
            & F.col("source_system").isin(list(systems))
        )
        .select("load_id", "source_system", "load_timestamp", "record_count",
                F.col("status").alias("load_status"), _load_delay().alias("load_delay_minutes"))
        .orderBy(F.col("load_timestamp").desc())
    )


def load_delay_by_system(load_log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per source system as stored: recent loads, failures, late loads and the worst delay."""
    delay = F.col("delay")
    recent = load_log.where(F.col("load_timestamp") >= ts_literal(days_before(as_of, days))).select(
        "source_system", "status", _load_delay().alias("delay")
    )
    return recent.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("load_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
        F.count_if(delay > 0).alias("late_count"),
        F.max(delay).cast("bigint").alias("max_delay_minutes"),
    )


def elapsed_days_to_settle(txn: DataFrame) -> DataFrame:
    """Every row plus ``days_to_settle``: elapsed time to settlement in whole days, floored."""
    return txn.withColumn(
        "days_to_settle", elapsed_whole_days(F.col("transaction_date"), F.col("settlement_date"))
    )


def settlement_gap_summary(txn: DataFrame, threshold_days: int = 5) -> DataFrame:
    """One row over the elapsed gap: rows, breaches, their share and the two mean gaps."""
    gap = F.col("gap")
    gaps = txn.select(elapsed_whole_days(F.col("transaction_date"), F.col("settlement_date")).alias("gap"))
    agg = gaps.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(gap > F.lit(threshold_days)).alias("gap_breaches"),
        F.avg(gap).alias("_avg_all"),
        F.avg(F.when(gap > F.lit(threshold_days), gap)).alias("_avg_breaches"),
    )
    return agg.select(
        "total_records",
        "gap_breaches",
        percent_half_even(F.col("gap_breaches"), F.col("total_records"), 1).alias("breach_pct"),
        round_half_even(F.col("_avg_all"), 1).alias("avg_gap_all"),
        round_half_even(F.col("_avg_breaches"), 1).alias("avg_gap_breaches"),
    )


def late_arrivals_by_program(txn: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                             late_days: int = 1, very_late_days: int = 5) -> DataFrame:
    """Per program, how many recent rows reached the lake late, to tell late source data from
    slow processing: rows whose ``loaded_at`` is more than ``late_days`` (``very_late_days``)
    elapsed days after ``transaction_date``, their share and the longest arrival lag in days."""
    lag = elapsed_whole_days(F.col("transaction_date"), F.col("loaded_at"))
    rows = _recent(txn, as_of, months).select("program_code", lag.alias("lag"))
    agg = rows.groupBy("program_code").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("lag") > F.lit(late_days)).alias("late_count"),
        F.count_if(F.col("lag") > F.lit(very_late_days)).alias("very_late_count"),
        F.max("lag").alias("max_arrival_lag_days"),
    )
    return agg.select(
        "program_code", "total_transactions", "late_count", "very_late_count",
        percent_half_up(F.col("late_count"), F.col("total_transactions"), 2).alias("late_pct"),
        "max_arrival_lag_days",
    ).orderBy(F.col("late_pct").desc())


def invalid_eligibility_ranges(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                               status: str = "PENDING") -> DataFrame:
    """Partner rows whose eligibility ends before it starts, with the recent pending payments of
    that partner id that the eligibility check therefore cannot place in scope."""
    bad = partners.where(F.col("eligibility_end_date") < F.col("eligibility_start_date")).select(
        "partner_id", "partner_name", "eligibility_start_date", "eligibility_end_date", "updated_at"
    )
    pending = (
        _recent(txn, as_of, months).where((F.col("status") == F.lit(status)) & F.col("partner_id").isNotNull())
        .groupBy("partner_id").agg(F.count(F.lit(1)).alias("pending_payments"))
    )
    return bad.join(pending, "partner_id", "left").select(
        "partner_id", "partner_name", "eligibility_start_date", "eligibility_end_date", "updated_at",
        F.coalesce(F.col("pending_payments"), F.lit(0)).alias("pending_payments"),
    )


def system_flow_check(load_log: DataFrame, upstream: str = "CRM", downstream: str = "HPOM") -> DataFrame:
    """Per load date, what the upstream system delivered against what the downstream one loaded.

    Only successful loads count toward records; failed and partial loads are counted apart.
    System names match exactly. ``flow_status`` is MATCHED when both sides loaded the same
    number of records, NO_SUCCESSFUL_LOAD when neither loaded any that day, MISSING_DOWNSTREAM /
    MISSING_UPSTREAM when one side didn't, else VARIANCE.
    """
    day = F.col("load_timestamp").cast("date").alias("load_date")
    ok = F.col("status") == F.lit("SUCCESS")
    loads = load_log.where(F.col("source_system").isin(upstream, downstream))
    per_side = loads.groupBy(day).agg(
        F.count_if(F.col("source_system") == upstream).alias("upstream_loads"),
        F.count_if(F.col("source_system") == downstream).alias("downstream_loads"),
        F.sum(F.when(ok & (F.col("source_system") == upstream), F.col("record_count"))).alias("upstream_records"),
        F.sum(F.when(ok & (F.col("source_system") == downstream), F.col("record_count"))).alias("downstream_records"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("unsuccessful_loads"),
    )
    up, down = F.col("upstream_records"), F.col("downstream_records")
    status = (
        F.when(up == down, F.lit("MATCHED"))
        .when(up.isNull() & down.isNull(), F.lit("NO_SUCCESSFUL_LOAD"))
        .when(down.isNull(), F.lit("MISSING_DOWNSTREAM"))
        .when(up.isNull(), F.lit("MISSING_UPSTREAM"))
        .otherwise(F.lit("VARIANCE"))
    )
    return per_side.select(
        "load_date", "upstream_loads", "downstream_loads",
        up.cast("bigint").alias("upstream_records"), down.cast("bigint").alias("downstream_records"),
        (up - down).cast("bigint").alias("record_gap"), "unsuccessful_loads", status.alias("flow_status"),
    ).orderBy(F.col("load_date").desc())


def partner_version_conflicts(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                              status: str = "PENDING") -> DataFrame:
    """Superseded partner versions whose tier or eligibility range differs from the current one,
    with the recent payments of ``status`` that the eligibility check labels differently under
    the two, so a master-data change that moves payments in or out of scope is visible.

    The current version has the latest ``updated_at``; ties go to the greater tier, start, end
    and name, NULLs lowest. Versions are compared NULL-safely. The label depends on a payment's
    calendar day and on whether it falls after midnight, so payments are first reduced to one
    row per (partner, day, after-midnight): a partner holding a large share of payments becomes
    at most two rows per day before the join, and any member of such a row labels it exactly.
    """
    fields = ["partner_tier", "eligibility_start_date", "eligibility_end_date"]
    known = partners.where(F.col("partner_id").isNotNull())
    current = known.groupBy("partner_id").agg(
        F.max(F.struct("updated_at", *fields, "partner_name")).alias("cur")
    ).select("partner_id", *[F.col(f"cur.{c}").alias(f"current_{c}") for c in ["updated_at", *fields, "partner_name"]])
    versions = known.select("partner_id", "updated_at", *fields).distinct()
    tier_changed = ~F.col("partner_tier").eqNullSafe(F.col("current_partner_tier"))
    range_changed = ~(F.col("eligibility_start_date").eqNullSafe(F.col("current_eligibility_start_date"))
                      & F.col("eligibility_end_date").eqNullSafe(F.col("current_eligibility_end_date")))
    conflicts = versions.join(current, "partner_id").where(tier_changed | range_changed).withColumn(
        "change_type",
        F.when(tier_changed & range_changed, F.lit("TIER_AND_RANGE")).when(tier_changed, F.lit("TIER"))
        .otherwise(F.lit("RANGE")),
    )
    day = F.col("transaction_date").cast("date")
    payments = (
        _recent(txn, as_of, months)
        .where((F.col("status") == F.lit(status)) & F.col("partner_id").isNotNull())
        .groupBy("partner_id", day.alias("_day"), (F.col("transaction_date") > as_timestamp(day)).alias("_late"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("incentive_amount").alias("_amount"),
             F.min("transaction_date").alias("_ts"))
    )
    ts = F.col("_ts")
    differs = eligibility_label(ts, F.col("eligibility_start_date"), F.col("eligibility_end_date")) != eligibility_label(
        ts, F.col("current_eligibility_start_date"), F.col("current_eligibility_end_date"))
    keys = ["partner_id", "current_partner_name", "updated_at", "partner_tier", "current_partner_tier",
            "eligibility_start_date", "eligibility_end_date", "current_eligibility_start_date",
            "current_eligibility_end_date", "change_type"]
    counted = conflicts.join(payments, "partner_id", "left").groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("recent_payments"),
        F.coalesce(F.sum(F.when(differs, F.col("_n"))), F.lit(0)).cast("bigint").alias("relabelled_payments"),
        F.coalesce(F.sum(F.when(differs, F.col("_amount"))), F.lit(0)).cast("decimal(28,2)").alias("relabelled_amount"),
    )
    return counted.select(
        "partner_id", F.col("current_partner_name").alias("partner_name"),
        F.col("updated_at").alias("version_updated_at"), F.col("partner_tier").alias("version_tier"),
        "current_partner_tier", F.col("eligibility_start_date").alias("version_start_date"),
        F.col("eligibility_end_date").alias("version_end_date"),
        F.col("current_eligibility_start_date").alias("current_start_date"),
        F.col("current_eligibility_end_date").alias("current_end_date"),
        "change_type", "recent_payments", "relabelled_payments", "relabelled_amount",
    ).orderBy(F.col("relabelled_payments").desc(), F.col("partner_id").asc(), F.col("version_updated_at").asc())


def load_volume_drift(load_log: DataFrame, history_loads: int = 7, min_history: int = 3,
                      drop_ratio: float = 0.5, spike_ratio: float = 2.0) -> DataFrame:
    """Every load's record count against the usual volume of its slot, to catch a feed that
    suddenly delivers far fewer (or far more) records while still reporting success.

    A slot is a source system (as stored) and the hour of its scheduled time. The baseline is the
    median record count of the successful loads among the ``history_loads`` loads of the slot
    before this one, ordered by scheduled time and load id. Flags, first match wins:
    NO_BASELINE (fewer than ``min_history`` such loads), NO_COUNT, DROP (below ``drop_ratio``
    times the baseline), SPIKE (above ``spike_ratio`` times it), else NORMAL. The load log holds
    one row per load, so the per-slot window stays small at any data volume.
    """
    slot = Window.partitionBy("source_system", "scheduled_hour").orderBy("expected_load_time", "load_id")
    previous = slot.rowsBetween(-history_loads, -1)
    succeeded = F.when(F.col("status") == F.lit("SUCCESS"), F.col("record_count"))
    scored = load_log.withColumn("scheduled_hour", F.hour("expected_load_time")).select(
        "load_id", "source_system", "scheduled_hour", "expected_load_time",
        "load_timestamp", "status", "record_count",
        F.count(succeeded).over(previous).alias("baseline_loads"),
        F.percentile(succeeded, 0.5).over(previous).alias("baseline_records"),
    )
    count, base = F.col("record_count"), F.col("baseline_records")
    flag = (
        F.when(F.col("baseline_loads") < F.lit(min_history), F.lit("NO_BASELINE"))
        .when(count.isNull(), F.lit("NO_COUNT"))
        .when(count < F.lit(drop_ratio) * base, F.lit("DROP"))
        .when(count > F.lit(spike_ratio) * base, F.lit("SPIKE"))
        .otherwise(F.lit("NORMAL"))
    )
    return scored.select(
        "load_id", "source_system", "scheduled_hour", "expected_load_time", "load_timestamp", "status",
        "record_count", "baseline_loads", "baseline_records",
        F.try_divide(count.cast("double"), base).alias("baseline_ratio"), flag.alias("drift_flag"),
    ).orderBy(F.col("expected_load_time").desc(), F.col("load_id").desc())


def pending_settlement_aging(txn: DataFrame, as_of=DEFAULT_AS_OF, status: str = "PENDING",
                             bounds: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Per program, the payments still in ``status`` as of ``as_of`` and how long they have waited.

    Each payment counts in its latest version loaded by ``as_of``, so a payment later revised to
    settled leaves the backlog; payments earned after ``as_of`` are not yet due. Age is midnights
    crossed from the transaction date to ``as_of``, bucketed by ``bounds`` (inclusive upper
    bounds). The latest version is an aggregate over the pruned columns, so a payment with many
    versions is combined map-side.
    """
    if len(bounds) != 3:
        raise ValueError("need three age bounds")
    cutoff = ts_literal(as_of)
    known = txn.where(F.col("loaded_at") <= cutoff).select(
        "transaction_id", "loaded_at", "program_code", "transaction_date", "incentive_amount", "status"
    )
    current = latest_per_key(known, "transaction_id", "loaded_at")
    age = F.col("age")
    waiting = current.where((F.col("status") == F.lit(status)) & (F.col("transaction_date") <= cutoff)).select(
        "program_code", "incentive_amount",
        day_boundaries_crossed(F.col("transaction_date"), cutoff).alias("age"),
    )
    a, b, c = (F.lit(int(x)) for x in bounds)
    return waiting.groupBy("program_code").agg(
        F.count(F.lit(1)).alias("pending_payments"),
        F.sum("incentive_amount").cast("decimal(28,2)").alias("pending_amount"),
        F.count_if(age <= a).alias(f"age_0_{bounds[0]}_days"),
        F.count_if((age > a) & (age <= b)).alias(f"age_{bounds[0] + 1}_{bounds[1]}_days"),
        F.count_if((age > b) & (age <= c)).alias(f"age_{bounds[1] + 1}_{bounds[2]}_days"),
        F.count_if(age > c).alias(f"age_over_{bounds[2]}_days"),
        F.max(age).alias("oldest_pending_days"),
    ).orderBy(F.col("pending_amount").desc_nulls_last(), F.col("program_code").asc_nulls_last())
