"""Data-quality checks and z-score outliers on hand-built rows, and against pandas."""

import numpy as np
import pandas as pd

from ledgerlens.operators import anomaly, quality
from tests.builders import d, partners, source, transactions, ts

AS_OF = "2025-06-30 12:00:00"


def test_null_check_with_no_rows_today(spark):
    txn = transactions(spark, [{"transaction_date": ts("2025-06-01 10:00:00"), "partner_id": None}])
    row = quality.null_check(txn, AS_OF).first()
    assert row.total_records == 0
    assert row.null_partner_id is None and row.null_status is None
    assert (row.check_type, row.table_name) == ("NULL_CHECK", "transactions")


def test_null_check_counts_only_nulls(spark):
    txn = transactions(spark, [
        {"transaction_date": ts("2025-06-30 00:00:00"), "partner_id": None, "status": ""},
        {"transaction_date": ts("2025-07-02 00:00:00"), "partner_id": " ", "status": None},
        {"transaction_date": ts("2025-06-29 23:59:59"), "partner_id": None},
    ])
    row = quality.null_check(txn, AS_OF).first()
    assert (row.total_records, row.null_partner_id, row.null_status, row.null_txn_date) == (2, 1, 1, 0)


def test_duplicate_keys_need_all_three_keys(spark):
    t = ts("2025-06-01 10:00:00")
    txn = transactions(spark, [
        {"transaction_id": "A", "partner_id": "P1", "transaction_date": t},
        {"transaction_id": "A", "partner_id": "P2", "transaction_date": t},
        {"transaction_id": "B", "partner_id": None, "transaction_date": t},
        {"transaction_id": "B", "partner_id": None, "transaction_date": t},
    ])
    got = [(r.transaction_id, r.partner_id, r.duplicate_count) for r in quality.duplicate_keys(txn).collect()]
    assert got == [("B", None, 2)]


def test_orphans_include_null_and_padded_ids(spark):
    t = ts("2025-06-30 08:00:00")
    txn = transactions(spark, [
        {"partner_id": "P1", "transaction_date": t},
        {"partner_id": "P1 ", "transaction_date": t},
        {"partner_id": None, "transaction_date": t},
        {"partner_id": "P9", "transaction_date": ts("2025-06-28 08:00:00")},
    ])
    dims = partners(spark, [{"partner_id": "P1"}, {"partner_id": "P1"}])
    got = sorted((r.partner_id or "<null>") for r in quality.orphan_records(txn, dims, AS_OF).collect())
    assert got == ["<null>", "P1 "]


def test_volume_trend_skips_days_without_rows(spark):
    txn = transactions(spark, [
        {"transaction_date": ts("2025-06-20 10:00:00")},
        {"transaction_date": ts("2025-06-21 10:00:00")},
        {"transaction_date": ts("2025-06-21 11:00:00")},
        {"transaction_date": ts("2025-06-23 10:00:00")},
    ])
    got = [(str(r.load_date), r.record_count, r.prev_day_count, r.day_over_day_change)
           for r in quality.daily_volume_trend(txn, AS_OF).collect()]
    assert got == [("2025-06-23", 1, 2, -1), ("2025-06-21", 2, 1, 1), ("2025-06-20", 1, None, None)]


def test_group_outliers_skip_flat_and_single_groups(spark):
    rows = [{"program_code": "FLAT", "incentive_amount": 5, "transaction_date": ts("2025-06-30 08:00:00")}] * 4
    rows += [{"program_code": "ONE", "incentive_amount": 9, "transaction_date": ts("2025-06-30 08:00:00")}]
    assert anomaly.group_zscore_outliers(transactions(spark, rows), AS_OF).count() == 0


def test_group_outlier_tests_unrounded_z(spark):
    # A z just above 3 that rounds to 3.0: the group check flags it, the whole-table check does not.
    base = [100.0] * 500 + [-100.0] * 500

    def z_of(x):
        vals = np.array(base + [x])
        return (x - vals.mean()) / vals.std(ddof=1)

    lo, hi = 0.0, 1000.0
    for _ in range(100):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if z_of(mid) < 3.003 else (lo, mid)
    x = round(lo, 2)
    assert 3.0 < z_of(x) < 3.005
    when = ts("2025-06-30 08:00:00")
    txn = transactions(spark, [{"program_code": "A", "incentive_amount": v, "transaction_date": when}
                               for v in base + [x]])
    flagged = anomaly.group_zscore_outliers(txn, AS_OF).collect()
    assert len(flagged) == 1 and flagged[0].z_score == 3.0
    assert anomaly.zscore_anomalies(txn).count() == 0


def test_zscore_matches_pandas(spark):
    rng = np.random.default_rng(7)
    amounts = np.round(rng.normal(5000, 1200, 400), 2)
    amounts[[10, 20, 30]] = [95000, -30000, 40000]
    rows = [{"incentive_amount": float(a), "transaction_date": ts("2025-06-01 10:00:00")} for a in amounts]
    rows.append({"incentive_amount": None, "transaction_date": ts("2025-06-01 10:00:00")})
    txn = transactions(spark, rows)
    s = pd.Series(amounts)
    z = ((s - s.mean()) / s.std()).round(2)
    expected = {f"TX{i:012d}" for i in z[z.abs() > 3].index}
    assert {r.transaction_id for r in anomaly.zscore_anomalies(txn).collect()} == expected
    summary = anomaly.anomaly_summary(txn).first()
    assert summary.anomaly_count == len(expected)
    assert summary.mean_value == round(s.mean(), 2) and summary.std_value == round(s.std(), 2)


def test_null_profile_matches_pandas(spark):
    txn = transactions(spark, [
        {"partner_id": None, "transaction_date": ts("2025-06-01 10:00:00")},
        {"status": None, "transaction_date": None},
        {"status": "None", "transaction_date": ts("2025-06-01 10:00:00")},
    ])
    pdf = txn.toPandas()
    nulls = pdf.isnull().sum()
    pct = (pdf.isnull().mean() * 100).round(2)
    expected = [(c, int(nulls[c]), float(pct[c]), 3) for c in pdf.columns if nulls[c] > 0]
    got = [tuple(r) for r in quality.null_profile(txn).collect()]
    assert got == expected


def test_status_shares(spark):
    txn = transactions(spark, [{"status": s, "transaction_date": ts("2025-06-30 09:00:00")}
                               for s in ["SETTLED"] * 5 + ["settled", None, None]])
    got = {r.status: (r.record_count, r.pct_of_total) for r in quality.status_distribution(txn, AS_OF).collect()}
    assert got == {"SETTLED": (5, 62.5), "settled": (1, 12.5), None: (2, 25.0)}
    mix = {r.status: r.pct for r in quality.status_mix(txn).collect()}
    assert mix == {"SETTLED": 83.3, "settled": 16.7}


def test_repeated_and_revised_ids_keep_the_null_id_group(spark):
    src = source(spark, [
        {"transaction_id": None, "incentive_amount": 1}, {"transaction_id": None, "incentive_amount": 2},
        {"transaction_id": "A", "incentive_amount": 1},
        {"transaction_id": "A", "incentive_amount": 1, "load_date": d("2025-06-29")},
        {"transaction_id": "B", "incentive_amount": 1},
    ])
    got = {r.transaction_id: tuple(r)[1:] for r in quality.source_duplicate_keys(src).collect()}
    assert got == {"A": (2, 1, 2), None: (2, 2, 1)}
    txn = transactions(spark, [
        {"transaction_id": None, "loaded_at": ts("2025-06-01 00:00:00")},
        {"transaction_id": None, "loaded_at": ts("2025-06-02 00:00:00"), "status": "PENDING"},
        {"transaction_id": "C", "loaded_at": ts("2025-06-01 00:00:00")},
        {"transaction_id": "C", "loaded_at": ts("2025-06-01 00:00:00")},
    ])
    got = {r.transaction_id: tuple(r)[1:5] for r in quality.transaction_revisions(txn).collect()}
    assert got == {None: (2, 2, 1, 1)}
