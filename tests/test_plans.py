"""Physical plans: filters reach the scan, only needed columns are read, no Python in the path."""

import contextlib
import io

import pytest

from ledgerlens.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORTS = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
           and getattr(getattr(reports, n), "__module__", "") == reports.__name__]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_functions_in_plan(spark, small_dir, name):
    text = plan(getattr(reports, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_time_window_is_pushed_to_the_scan(spark, small_dir):
    text = plan(reports.settlement_lag_breaches(spark, small_dir))
    assert "GreaterThanOrEqual(transaction_date,2025-03-30T12:00)" in text
    assert "EqualTo(status,PENDING)" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan(reports.null_check(spark, small_dir))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("loaded_at" not in line and "settlement_date" not in line for line in read)


def test_orphans_use_an_anti_join(spark, small_dir):
    text = plan(reports.orphan_records(spark, small_dir))
    assert "LeftAnti" in text


def test_reconciliation_date_filter_is_pushed(spark, small_dir):
    text = plan(reports.recon_summary(spark, small_dir))
    assert "EqualTo(load_date,2025-06-30)" in text and "EqualTo(report_date,2025-06-30)" in text


def test_extract_meets_monthly_measures_without_shuffling_facts(spark, small_dir):
    text = plan(reports.bi_extract(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_break_aging_combines_both_sides_before_the_join(spark, small_dir):
    text = plan(reports.recon_break_aging(spark, small_dir))
    assert "partial_count(1)" in text and "partial_min(report_date" in text
    assert "LessThanOrEqual(load_date,2025-06-30)" in text and "LessThanOrEqual(report_date,2025-06-30)" in text


def test_version_conflicts_reduce_payments_before_the_join(spark, small_dir):
    text = plan(reports.partner_version_conflicts(spark, small_dir))
    assert "partial_min(transaction_date" in text
    assert "EqualTo(status,PENDING)" in text


def test_pending_aging_reads_only_what_it_labels(spark, small_dir):
    text = plan(reports.pending_settlement_aging(spark, small_dir))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("partner_id" not in line and "settlement_date" not in line for line in read)
    assert "LessThanOrEqual(loaded_at,2025-06-30T12:00)" in text


def test_gap_by_tier_totals_payments_per_partner_before_the_join(spark, small_dir):
    text = plan(reports.settlement_gap_by_tier(spark, small_dir))
    assert "partial_count(1)" in text and "GreaterThanOrEqual(transaction_date,2025-03-30T12:00)" in text


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def small_skew_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_partner_with_a_third_of_the_rows_is_split_not_dropped(spark, small_skew_thresholds):
    from datetime import timedelta

    from ledgerlens.operators import settlement
    from tests.builders import d, partners, transactions, ts

    start = ts("2025-06-01 10:00:00")
    txn = transactions(spark, [{"partner_id": "HOT" if i % 3 == 0 else f"P{i % 97}", "status": "PENDING",
                                "transaction_date": start + timedelta(minutes=i)} for i in range(3000)])
    dims = partners(spark, [{"partner_id": "HOT", "eligibility_start_date": d("2025-06-02"),
                             "eligibility_end_date": d("2025-06-02")}]
                    + [{"partner_id": f"P{k}", "eligibility_start_date": d("2025-01-01")} for k in range(97)])
    df = settlement.eligibility_check(txn, dims, "2025-06-30 12:00:00")
    rows = df.collect()
    assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == 3000
    hot = [r.eligibility_status for r in rows if r.partner_id == "HOT"]
    want = ["BEFORE_ELIGIBILITY" if (start + timedelta(minutes=i)) < ts("2025-06-02 00:00:00")
            else "AFTER_ELIGIBILITY" if (start + timedelta(minutes=i)) > ts("2025-06-02 00:00:00") else "IN_SCOPE"
            for i in range(0, 3000, 3)]
    assert sorted(hot) == sorted(want)
