"""Reports over a folder of tables: each reads what it needs from ``data_dir`` and runs one operator.

``data_dir`` holds one ``<table>.parquet`` per table. Every function returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import anomaly, approx, dashboard, extract, quality, reconcile, settlement, sla
from ledgerlens.operators.settlement import elapsed_days_to_settle as _elapsed
from ledgerlens.sources.tables import load

DEFAULT_AS_OF = "2025-06-30 12:00:00"
DEFAULT_RUN_DATE = "2025-06-30"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name, verify=False)


# Settlement-delay investigation


def settlement_lag_breaches(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.settlement_lag_breaches(_t(spark, data_dir, "transactions"), as_of)


def settlement_gap_by_program(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.settlement_gap_by_program(_t(spark, data_dir, "transactions"), as_of)


def settlement_gap_by_partner(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.settlement_gap_by_partner(_t(spark, data_dir, "transactions"), as_of)


def settlement_gap_by_tier(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.settlement_gap_by_tier(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def top_breaching_partners(spark, data_dir, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return settlement.top_breaching_partners(_t(spark, data_dir, "transactions"), as_of, k)


def eligibility_check(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.eligibility_check(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def eligibility_by_partner(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.eligibility_by_partner(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def load_delays(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.load_delays(_t(spark, data_dir, "edl_load_log"), as_of)


def load_delay_by_system(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.load_delay_by_system(_t(spark, data_dir, "edl_load_log"), as_of)


def late_arrivals_by_program(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.late_arrivals_by_program(_t(spark, data_dir, "transactions"), as_of)


def invalid_eligibility_ranges(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.invalid_eligibility_ranges(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def system_flow_check(spark, data_dir) -> DataFrame:
    return settlement.system_flow_check(_t(spark, data_dir, "edl_load_log"))


def partner_version_conflicts(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.partner_version_conflicts(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def pending_settlement_aging(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement.pending_settlement_aging(_t(spark, data_dir, "transactions"), as_of)


def load_volume_drift(spark, data_dir) -> DataFrame:
    return settlement.load_volume_drift(_t(spark, data_dir, "edl_load_log"))


def elapsed_days_to_settle(spark, data_dir) -> DataFrame:
    return _elapsed(_t(spark, data_dir, "transactions"))


def settlement_gap_summary(spark, data_dir) -> DataFrame:
    return settlement.settlement_gap_summary(_t(spark, data_dir, "transactions"))


# Data-quality checks


def null_check(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.null_check(_t(spark, data_dir, "transactions"), as_of)


def duplicate_keys(spark, data_dir) -> DataFrame:
    return quality.duplicate_keys(_t(spark, data_dir, "transactions"))


def exact_duplicate_rows(spark, data_dir) -> DataFrame:
    return quality.exact_duplicate_rows(_t(spark, data_dir, "transactions"))


def transaction_revisions(spark, data_dir) -> DataFrame:
    return quality.transaction_revisions(_t(spark, data_dir, "transactions"))


def source_duplicate_keys(spark, data_dir) -> DataFrame:
    return quality.source_duplicate_keys(_t(spark, data_dir, "edl_transactions"))


def orphan_records(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.orphan_records(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def source_orphan_records(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return quality.source_orphan_records(_t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "partners"), run_date)


def group_zscore_outliers(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return anomaly.group_zscore_outliers(_t(spark, data_dir, "transactions"), as_of)


def status_distribution(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.status_distribution(_t(spark, data_dir, "transactions"), as_of)


def daily_volume_trend(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.daily_volume_trend(_t(spark, data_dir, "transactions"), as_of)


def daily_null_rates(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.daily_null_rates(_t(spark, data_dir, "transactions"), as_of)


# Reconciliation


def recon_summary(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_summary(_t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date)


def recon_summary_by_partner(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_summary_by_partner(
        _t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date
    )


def month_end_recon(spark, data_dir, month="2025-06") -> DataFrame:
    return reconcile.month_end_recon(_t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), month)


def recon_record_breaks(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_record_breaks(
        _t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date
    )


def recon_phantoms(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_phantoms(_t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date)


def recon_break_aging(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_break_aging(_t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date)


def recon_health_by_program(spark, data_dir, first="2025-06-01", last="2025-06-30") -> DataFrame:
    return reconcile.recon_health_by_program(_t(spark, data_dir, "edl_transactions"),
                                             _t(spark, data_dir, "reporting_transactions"), first, last)


def recon_status_matrix(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile.recon_status_matrix(
        _t(spark, data_dir, "edl_transactions"), _t(spark, data_dir, "reporting_transactions"), run_date
    )


# Profiling and anomalies


def null_profile_transactions(spark, data_dir) -> DataFrame:
    return quality.null_profile(_t(spark, data_dir, "transactions"))


def null_profile_cases(spark, data_dir) -> DataFrame:
    return quality.null_profile(_t(spark, data_dir, "cases"))


def category_counts_programs(spark, data_dir) -> DataFrame:
    return quality.category_counts(_t(spark, data_dir, "transactions"))


def category_counts_cases(spark, data_dir) -> DataFrame:
    return quality.category_counts(_t(spark, data_dir, "cases"))


def zscore_anomalies(spark, data_dir) -> DataFrame:
    return anomaly.zscore_anomalies(_t(spark, data_dir, "transactions"))


def anomaly_summary(spark, data_dir) -> DataFrame:
    return anomaly.anomaly_summary(_t(spark, data_dir, "transactions"))


# SLA


def sla_classify(spark, data_dir) -> DataFrame:
    return sla.sla_classify(_t(spark, data_dir, "cases"))


def sla_breach_summary(spark, data_dir) -> DataFrame:
    return sla.sla_breach_summary(_t(spark, data_dir, "cases"))


def sla_by_priority(spark, data_dir) -> DataFrame:
    return sla.sla_by_priority(_t(spark, data_dir, "cases"))


def sla_by_team(spark, data_dir) -> DataFrame:
    return sla.sla_by_team(_t(spark, data_dir, "cases"))


def sla_breach_by_customer(spark, data_dir) -> DataFrame:
    return sla.sla_breach_by_customer(_t(spark, data_dir, "cases"))


def open_case_backlog(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sla.open_case_backlog(_t(spark, data_dir, "cases"), as_of)


def case_type_sla(spark, data_dir) -> DataFrame:
    return sla.case_type_sla(_t(spark, data_dir, "cases"))


# Dashboard panels


def amount_histogram(spark, data_dir, bins: int = 40) -> DataFrame:
    return dashboard.amount_histogram(_t(spark, data_dir, "transactions"), bins=bins)


def resolution_histogram(spark, data_dir, bins: int = 40) -> DataFrame:
    return dashboard.resolution_histogram(_t(spark, data_dir, "cases"), bins=bins)


def status_mix(spark, data_dir) -> DataFrame:
    return dashboard.status_mix(_t(spark, data_dir, "transactions"))


def sla_rate_by_priority(spark, data_dir) -> DataFrame:
    return dashboard.sla_rate_by_priority(_t(spark, data_dir, "cases"))


def avg_resolution_by_team(spark, data_dir) -> DataFrame:
    return dashboard.avg_resolution_by_team(_t(spark, data_dir, "cases"))


# BI extract and its stages


def date_dimensions(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.date_dimensions(_t(spark, data_dir, "transactions"), as_of)


def dimension_enrich(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    base = extract.date_dimensions(_t(spark, data_dir, "transactions"), as_of)
    return extract.dimension_enrich(base, _t(spark, data_dir, "partners"), _t(spark, data_dir, "programs"))


def monthly_metrics(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.monthly_metrics(extract.date_dimensions(_t(spark, data_dir, "transactions"), as_of))


def settlement_tier(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.settlement_tier(extract.date_dimensions(_t(spark, data_dir, "transactions"), as_of))


def budget_utilization(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    monthly = extract.monthly_metrics(extract.date_dimensions(_t(spark, data_dir, "transactions"), as_of))
    return extract.budget_utilization(monthly, _t(spark, data_dir, "programs"))


def bi_extract(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.bi_extract(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"),
                              _t(spark, data_dir, "programs"), as_of)


def budget_burn(spark, data_dir) -> DataFrame:
    return extract.budget_burn(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "programs"))


def weekly_program_volume(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.weekly_program_volume(_t(spark, data_dir, "transactions"), as_of)


def partner_tier_monthly(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.partner_tier_monthly(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "partners"), as_of)


def settlement_tier_mix(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extract.settlement_tier_mix(_t(spark, data_dir, "transactions"), as_of)


# Approximate aggregates


def approx_active_partners(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_active_partners(_t(spark, data_dir, "transactions"), as_of)


def approx_settlement_gap_quantiles(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_settlement_gap_quantiles(_t(spark, data_dir, "transactions"), as_of)


def approx_resolution_quantiles(spark, data_dir) -> DataFrame:
    return approx.approx_resolution_quantiles(_t(spark, data_dir, "cases"))


def approx_heavy_partners(spark, data_dir) -> DataFrame:
    return approx.approx_heavy_partners(_t(spark, data_dir, "transactions"))
