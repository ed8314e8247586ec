"""The flat BI extract and its stages: calendar columns, dimensions, monthly measures, tiers.

Each stage is usable alone. ``bi_extract`` chains them: two years of transactions get calendar
attributes, active-partner and program attributes, a settlement tier, their program-month's
measures and the month's budget utilisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    day_boundaries_crossed,
    full_month_name,
    ts_literal,
    week_start_sunday,
    years_before,
)
from ledgerlens.functions.numeric import percent_half_up
from ledgerlens.functions.rules import DEFAULT_TIER_BOUNDS, TIER_LABELS
from ledgerlens.functions.rules import settlement_tier as tier_of
from ledgerlens.sources.workspace import materialize

DEFAULT_AS_OF = "2025-06-30 12:00:00"
MONEY_TOTAL = "decimal(28,2)"
PAYMENT_COLUMNS = ["transaction_id", "partner_id", "program_code", "incentive_amount", "status",
                   "transaction_date", "settlement_date"]
PARTNER_ATTRIBUTES = ["partner_name", "partner_tier", "region", "country", "partner_type"]
MONTH_KEYS = ["program_code", "txn_year", "txn_month"]


def base_window(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """Rows from ``as_of`` minus ``years`` years, same time of day, with no upper bound."""
    return txn.where(F.col("transaction_date") >= ts_literal(years_before(as_of, years)))


def date_dimensions(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """The rolling window's payment columns plus calendar attributes and the day gap."""
    ts = F.col("transaction_date")
    return base_window(txn, as_of, years).select(
        *PAYMENT_COLUMNS,
        F.year(ts).alias("txn_year"),
        F.month(ts).alias("txn_month"),
        full_month_name(ts).alias("txn_month_name"),
        F.quarter(ts).alias("txn_quarter"),
        week_start_sunday(ts).alias("week_start"),
        day_boundaries_crossed(ts, F.col("settlement_date")).alias("days_to_settle"),
    )


def active_partner_attributes(partners: DataFrame) -> DataFrame:
    """Attributes of partner rows with ``active_flag = 1``; filtered before any join."""
    return partners.where(F.col("active_flag") == 1).select("partner_id", *PARTNER_ATTRIBUTES)


def enrich_partners(base: DataFrame, partners: DataFrame) -> DataFrame:
    """Left join of active partners' attributes; unmatched or inactive rows keep NULLs.

    The planner broadcasts the dimension when its size allows; otherwise AQE splits the
    partitions of a partner that holds a large share of the facts.
    """
    return base.join(active_partner_attributes(partners), "partner_id", "left")


def program_attributes(programs: DataFrame) -> DataFrame:
    return programs.select("program_code", "program_name", "program_type",
                           F.col("budget_amount").alias("program_budget"))


def dimension_enrich(base: DataFrame, partners: DataFrame, programs: DataFrame) -> DataFrame:
    """Calendar rows plus active-partner and program attributes, unmatched rows kept."""
    cols = base.columns
    joined = enrich_partners(base, partners).join(program_attributes(programs), "program_code", "left")
    return joined.select(*cols, *PARTNER_ATTRIBUTES, "program_name", "program_type", "program_budget")


def settlement_tier(base: DataFrame, bounds: Sequence[int] = DEFAULT_TIER_BOUNDS,
                    labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Adds ``settlement_tier`` from ``days_to_settle``; NULL gaps are the last tier."""
    return base.withColumn("settlement_tier", tier_of(F.col("days_to_settle"), bounds, labels))


def _status_amount(status: str) -> F.Column:
    return F.when(F.col("status") == F.lit(status), F.col("incentive_amount")).otherwise(
        F.lit(0).cast("decimal(18,2)")
    )


def monthly_metrics(base: DataFrame) -> DataFrame:
    """Per (program, year, month) of calendar rows: counts, amounts, distinct partners, errors.

    ``active_partners`` counts distinct transacting partners, not the partner flag. The
    distinct count is planned as an aggregate on (keys, partner) first, so a partner holding a
    large share of the rows is combined before the shuffle.
    """
    return base.groupBy("program_code", "txn_year", "txn_month", "txn_month_name").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("incentive_amount").cast(MONEY_TOTAL).alias("total_incentive"),
        F.try_divide(F.sum("incentive_amount").cast("double"), F.count("incentive_amount")).alias("avg_incentive"),
        F.count_distinct("partner_id").alias("active_partners"),
        F.sum(_status_amount("SETTLED")).cast(MONEY_TOTAL).alias("settled_amount"),
        F.sum(_status_amount("PENDING")).cast(MONEY_TOTAL).alias("pending_amount"),
        F.count_if(F.col("status") == "ERROR").alias("error_count"),
    )


def _utilization(total: F.Column, budget: F.Column) -> F.Column:
    """100 * total / budget rounded half away from zero; NULL for a zero or missing budget.

    Worked out in whole cents: adding half a unit and dropping the remainder rounds once, exactly.
    """
    part = (F.abs(total) * 100).cast("decimal(30,0)") * F.lit(20000).cast("decimal(5,0)")
    whole = (F.abs(F.when(budget != 0, budget)) * 100).cast("decimal(20,0)")
    double_whole, rounded_up = whole * F.lit(2).cast("decimal(1,0)"), part + whole
    hundredths = (rounded_up - rounded_up % double_whole) / double_whole
    return F.signum(total) * F.signum(budget) * hundredths.cast("double") / 100


def budget_utilization(monthly: DataFrame, programs: DataFrame) -> DataFrame:
    """Each program-month's total as a share of the program's whole budget (not cumulative)."""
    return (
        monthly.join(program_attributes(programs).select("program_code", "program_budget"), "program_code", "left")
        .select(*MONTH_KEYS, "total_incentive", "program_budget",
                _utilization(F.col("total_incentive"), F.col("program_budget")).alias("budget_utilization_pct"))
    )


BI_EXTRACT_COLUMNS = [
    "transaction_id", "transaction_date", "txn_year", "txn_month", "txn_month_name", "txn_quarter",
    "week_start", "partner_id", "partner_name", "partner_tier", "region", "country", "partner_type",
    "program_code", "program_name", "program_type", "program_budget", "incentive_amount", "status",
    "days_to_settle", "settlement_tier", "monthly_txn_count", "monthly_total_incentive",
    "monthly_active_partners", "monthly_error_count", "budget_utilization_pct",
]


def bi_extract(txn: DataFrame, partners: DataFrame, programs: DataFrame, as_of=DEFAULT_AS_OF,
               years: int = 2, ordered: bool = True) -> DataFrame:
    """The flat extract, one row per enriched transaction, newest first.

    The monthly measures hold one row per program-month. They are written once to the shared
    checkpoint folder, so the planner knows their true size when it chooses the join.
    ``ordered=False`` skips the final global sort when the extract is only written to files.
    """
    base = date_dimensions(txn, as_of, years)
    monthly = monthly_metrics(base).select(
        *MONTH_KEYS,
        F.col("transaction_count").alias("monthly_txn_count"),
        F.col("total_incentive").alias("monthly_total_incentive"),
        F.col("active_partners").alias("monthly_active_partners"),
        F.col("error_count").alias("monthly_error_count"),
    )
    monthly = materialize(monthly, "bi_extract_monthly")
    rows = settlement_tier(dimension_enrich(base, partners, programs)).join(monthly, MONTH_KEYS, "left")
    out = rows.withColumn(
        "budget_utilization_pct", _utilization(F.col("monthly_total_incentive"), F.col("program_budget"))
    ).select(*BI_EXTRACT_COLUMNS)
    return out.orderBy(F.col("transaction_date").desc()) if ordered else out


def weekly_program_volume(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """Per (program, Sunday-start week): rows, amount and distinct transacting partners."""
    return (
        base_window(txn, as_of, years)
        .groupBy("program_code", week_start_sunday(F.col("transaction_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("incentive_amount").cast(MONEY_TOTAL).alias("total_incentive"),
             F.count_distinct("partner_id").alias("active_partners"))
    )


def partner_tier_monthly(txn: DataFrame, partners: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """Monthly volume per active-partner tier and region; unknown partners form NULL groups."""
    ts = F.col("transaction_date")
    # One row per partner and month meets the partners, however many payments a partner has.
    monthly = base_window(txn, as_of, years).groupBy(
        "partner_id", F.year(ts).alias("txn_year"), F.month(ts).alias("txn_month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("incentive_amount").alias("amount"))
    return (
        enrich_partners(monthly, partners)
        .groupBy("partner_tier", "region", "txn_year", "txn_month")
        .agg(F.sum("rows").alias("transaction_count"),
             F.sum("amount").cast(MONEY_TOTAL).alias("total_incentive"),
             F.count_distinct("partner_id").alias("partner_count"))
    )


def settlement_tier_mix(txn: DataFrame, as_of=DEFAULT_AS_OF, years: int = 2,
                        bounds: Sequence[int] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """Per (program, tier): rows and the tier's share of the program's rows.

    The share's denominator is a window over the aggregated (program, tier) rows only.
    """
    gap = day_boundaries_crossed(F.col("transaction_date"), F.col("settlement_date"))
    counts = (
        base_window(txn, as_of, years)
        .groupBy("program_code", tier_of(gap, bounds).alias("settlement_tier"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    program_rows = F.sum("record_count").over(Window.partitionBy("program_code"))
    return counts.withColumn("pct_of_program", percent_half_up(F.col("record_count"), program_rows, 2))


def budget_burn(txn: DataFrame, programs: DataFrame, statuses: Sequence[str] = ("SETTLED", "PENDING")) -> DataFrame:
    """Per program and calendar month: spend, spend dated outside the program's period, and the
    running total of spend against the program's whole budget, to show when a budget runs out.

    Spend is the amount of rows whose status is one of ``statuses`` (exact match); rows without
    a program or a transaction date belong to no program month and are left out. A row is
    outside the period when its day is before ``start_date`` or after ``end_date``; unknown
    bounds leave it inside. The cumulative share is rounded half away from zero and is NULL
    for a zero or missing budget. Spend is first totalled per (program, day), so the program
    table meets one row per program and day, and the running total is a window over the
    monthly rows of one program.
    """
    day = F.col("transaction_date").cast("date")
    daily = (
        txn.where(F.col("status").isin(list(statuses)) & F.col("program_code").isNotNull()
                  & F.col("transaction_date").isNotNull())
        .groupBy("program_code", day.alias("_day"))
        .agg(F.sum("incentive_amount").alias("_spend"))
    )
    dims = programs.select("program_code", "start_date", "end_date", "budget_amount")
    outside = (F.col("_day") < F.col("start_date")) | (F.col("_day") > F.col("end_date"))
    monthly = daily.join(dims, "program_code", "left").groupBy(
        "program_code", F.year("_day").alias("txn_year"), F.month("_day").alias("txn_month")
    ).agg(
        F.sum("_spend").cast(MONEY_TOTAL).alias("monthly_spend"),
        F.coalesce(F.sum(F.when(outside, F.col("_spend"))), F.lit(0)).cast(MONEY_TOTAL).alias("out_of_period_spend"),
        F.max("budget_amount").alias("budget_amount"),
    )
    so_far = Window.partitionBy("program_code").orderBy("txn_year", "txn_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("monthly_spend").over(so_far).cast(MONEY_TOTAL)
    return monthly.withColumn("cumulative_spend", cumulative).select(
        *MONTH_KEYS, "monthly_spend", "out_of_period_spend", "cumulative_spend", "budget_amount",
        _utilization(F.col("cumulative_spend"), F.col("budget_amount")).alias("cumulative_utilization_pct"),
        F.coalesce(F.col("cumulative_spend") > F.col("budget_amount"), F.lit(False)).alias("budget_exceeded"),
    ).orderBy(*MONTH_KEYS)
