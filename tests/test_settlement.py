"""Day gaps, windows and labels of the settlement investigation."""

from datetime import datetime

from ledgerlens.functions.dates import months_before
from ledgerlens.operators import settlement
from tests.builders import d, load_log, partners, transactions, ts

AS_OF = "2025-06-30 12:00:00"


def test_two_day_gaps_differ_across_midnight(spark):
    txn = transactions(spark, [
        {"transaction_date": ts("2025-06-01 23:59:00"), "settlement_date": ts("2025-06-02 00:01:00")},
        {"transaction_date": ts("2025-06-02 00:01:00"), "settlement_date": ts("2025-06-01 23:59:00")},
    ])
    boundaries = {r.transaction_id: r.days_gap for r in
                  settlement.settlement_lag_breaches(txn, AS_OF, threshold_days=-10, status="SETTLED").collect()}
    elapsed = {r.transaction_id: r.days_to_settle for r in settlement.elapsed_days_to_settle(txn).collect()}
    assert boundaries == {"TX000000000000": 1, "TX000000000001": -1}
    assert elapsed == {"TX000000000000": 0, "TX000000000001": -1}


def test_breach_is_strictly_greater_than_threshold(spark):
    txn = transactions(spark, [
        {"transaction_date": ts("2025-06-01 10:00:00"), "settlement_date": ts("2025-06-06 10:00:00"), "status": "PENDING"},
        {"transaction_date": ts("2025-06-01 10:00:00"), "settlement_date": ts("2025-06-07 10:00:00"), "status": "PENDING"},
        {"transaction_date": ts("2025-06-01 10:00:00"), "settlement_date": ts("2025-06-09 10:00:00"), "status": "PENDING "},
    ])
    rows = settlement.settlement_lag_breaches(txn, AS_OF).collect()
    assert [r.days_gap for r in rows] == [6]
    summary = settlement.settlement_gap_summary(txn).first()
    assert summary.gap_breaches == 2 and summary.total_records == 3


def test_month_window_clamps_at_month_end():
    assert months_before("2024-05-31 12:30:00", 3) == datetime(2024, 2, 29, 12, 30)
    assert months_before("2025-06-30 12:00:00", 3) == datetime(2025, 3, 30, 12, 0)


def test_integer_mean_truncates_toward_zero(spark):
    txn = transactions(spark, [
        {"program_code": "A", "transaction_date": ts("2025-06-01 10:00:00"), "settlement_date": ts("2025-06-02 10:00:00")},
        {"program_code": "A", "transaction_date": ts("2025-06-01 10:00:00"), "settlement_date": ts("2025-06-03 10:00:00")},
        {"program_code": "B", "transaction_date": ts("2025-06-10 10:00:00"), "settlement_date": ts("2025-06-07 10:00:00")},
        {"program_code": "B", "transaction_date": ts("2025-06-10 10:00:00"), "settlement_date": ts("2025-06-06 10:00:00")},
        {"program_code": "C", "transaction_date": ts("2025-06-10 10:00:00"), "settlement_date": None},
    ])
    got = {r.program_code: (r.avg_gap_days, r.total_transactions, r.max_gap_days)
           for r in settlement.settlement_gap_by_program(txn, AS_OF).collect()}
    assert got == {"A": (1, 2, 2), "B": (-3, 2, -3), "C": (None, 1, None)}


def test_eligibility_bounds_are_midnights(spark):
    txn = transactions(spark, [
        {"partner_id": "P1", "status": "PENDING", "transaction_date": ts("2025-05-15 09:00:00")},
        {"partner_id": "P2", "status": "PENDING", "transaction_date": ts("2025-05-15 09:00:00")},
        {"partner_id": "P3", "status": "PENDING", "transaction_date": ts("2025-04-01 00:00:00")},
        {"partner_id": None, "status": "PENDING", "transaction_date": ts("2025-04-01 00:00:00")},
    ])
    dims = partners(spark, [
        {"partner_id": "P1", "eligibility_start_date": d("2025-01-01"), "eligibility_end_date": d("2025-05-15")},
        {"partner_id": "P2", "eligibility_start_date": None, "eligibility_end_date": None, "active_flag": 0},
        {"partner_id": "P3", "eligibility_start_date": d("2025-04-02"), "eligibility_end_date": None},
    ])
    got = {r.partner_id: r.eligibility_status for r in settlement.eligibility_check(txn, dims, AS_OF).collect()}
    assert got == {"P1": "AFTER_ELIGIBILITY", "P2": "IN_SCOPE", "P3": "BEFORE_ELIGIBILITY"}


def test_load_delay_counts_minute_boundaries(spark):
    loads = load_log(spark, [
        {"expected_load_time": ts("2025-06-29 10:00:59"), "load_timestamp": ts("2025-06-29 10:01:00")},
        {"expected_load_time": ts("2025-06-29 10:05:00"), "load_timestamp": ts("2025-06-29 10:01:30")},
        {"expected_load_time": None, "load_timestamp": ts("2025-06-29 11:00:00")},
        {"source_system": "incentives", "expected_load_time": None, "load_timestamp": ts("2025-06-29 11:00:00")},
    ])
    got = {r.load_id: r.load_delay_minutes for r in settlement.load_delays(loads, AS_OF).collect()}
    assert got == {0: 1, 1: -4, 2: None}
    per_system = {r.source_system: (r.load_count, r.late_count, r.max_delay_minutes)
                  for r in settlement.load_delay_by_system(loads, AS_OF).collect()}
    assert per_system == {"INCENTIVES": (3, 1, 1), "incentives": (1, 0, None)}


def test_top_partners_break_ties_by_id(spark):
    rows = []
    for pid, n in (("P3", 2), ("P1", 2), ("P2", 3), (None, 5)):
        rows += [{"partner_id": pid, "status": "PENDING", "transaction_date": ts("2025-06-01 10:00:00"),
                  "settlement_date": ts("2025-06-20 10:00:00")}] * n
    got = [(r.rank, r.partner_id, r.breach_count) for r in
           settlement.top_breaching_partners(transactions(spark, rows), AS_OF, k=2).collect()]
    assert got == [(1, "P2", 3), (2, "P1", 2)]


def test_version_conflicts_relabel_payments_against_the_current_range(spark):
    txn = transactions(spark, [
        {"partner_id": "P1", "status": "PENDING", "transaction_date": ts("2025-05-15 00:00:00"), "incentive_amount": 1},
        {"partner_id": "P1", "status": "PENDING", "transaction_date": ts("2025-05-15 09:00:00"), "incentive_amount": 2},
        {"partner_id": "P1", "status": "PENDING", "transaction_date": ts("2025-06-01 00:00:00"), "incentive_amount": 4},
        {"partner_id": "P1", "status": "SETTLED", "transaction_date": ts("2025-06-01 00:00:00"), "incentive_amount": 8},
        {"partner_id": "P1", "status": "PENDING", "transaction_date": ts("2025-01-01 00:00:00"), "incentive_amount": 16},
        {"partner_id": None, "status": "PENDING", "transaction_date": ts("2025-06-01 00:00:00")},
    ])
    old, new = ts("2024-01-01 00:00:00"), ts("2025-02-01 00:00:00")
    dims = partners(spark, [
        {"partner_id": "P1", "updated_at": old, "eligibility_start_date": d("2025-01-01"),
         "eligibility_end_date": d("2025-05-15")},
        {"partner_id": "P1", "updated_at": new, "eligibility_start_date": d("2025-01-01"),
         "eligibility_end_date": d("2025-06-30")},
        {"partner_id": "P1", "updated_at": new, "eligibility_start_date": d("2025-01-01"),
         "eligibility_end_date": d("2025-06-30")},
        {"partner_id": "P2", "updated_at": old, "partner_tier": "Bronze"},
        {"partner_id": "P2", "updated_at": new, "partner_tier": "Gold"},
        {"partner_id": "P3", "updated_at": new, "partner_tier": "Gold"},
        {"partner_id": "P3", "updated_at": new, "partner_tier": "Silver"},
        {"partner_id": "P4", "updated_at": old, "partner_name": "Old name"},
        {"partner_id": "P4", "updated_at": new, "partner_name": "New name"},
        {"partner_id": None, "updated_at": old, "partner_tier": "Bronze"},
    ])
    got = {(r.partner_id, r.version_tier, r.current_partner_tier, r.change_type): (
        r.recent_payments, r.relabelled_payments, float(r.relabelled_amount))
        for r in settlement.partner_version_conflicts(txn, dims, AS_OF).collect()}
    assert got == {
        ("P1", "Gold", "Gold", "RANGE"): (3, 2, 6.0),
        ("P2", "Bronze", "Gold", "TIER"): (0, 0, 0.0),
        ("P3", "Gold", "Silver", "TIER"): (0, 0, 0.0),
    }


def test_version_conflicts_equal_a_per_payment_count(spark):
    """Reducing payments to (partner, day, after midnight) changes no count."""
    import random

    rng = random.Random(11)
    days = [d("2025-04-01").fromordinal(d("2025-04-01").toordinal() + i) for i in range(60)]
    pay_rows = []
    for _ in range(400):
        day = rng.choice(days)
        at = datetime(day.year, day.month, day.day) if rng.random() < 0.4 else datetime(
            day.year, day.month, day.day, rng.randrange(24), rng.randrange(60))
        pay_rows.append({"partner_id": rng.choice(["P1", "P2", "P3"]), "status": "PENDING",
                         "transaction_date": at, "incentive_amount": rng.randrange(1, 50)})
    version_rows = []
    for p in ["P1", "P2", "P3"]:
        for k in range(3):
            start = rng.choice(days + [None])
            end = rng.choice(days + [None])
            version_rows.append({"partner_id": p, "updated_at": datetime(2025, 1, 1 + k),
                                 "eligibility_start_date": start, "eligibility_end_date": end})

    def label(at, start, end):
        if start is not None and at < datetime(start.year, start.month, start.day):
            return "B"
        if end is not None and at > datetime(end.year, end.month, end.day):
            return "A"
        return "I"

    want = {}
    for p in ["P1", "P2", "P3"]:
        mine = [v for v in version_rows if v["partner_id"] == p]
        cur = max(mine, key=lambda v: v["updated_at"])
        for v in mine:
            if (v["eligibility_start_date"], v["eligibility_end_date"]) == (
                    cur["eligibility_start_date"], cur["eligibility_end_date"]):
                continue
            hits = [r for r in pay_rows if r["partner_id"] == p and label(
                r["transaction_date"], v["eligibility_start_date"], v["eligibility_end_date"]) != label(
                r["transaction_date"], cur["eligibility_start_date"], cur["eligibility_end_date"])]
            want[(p, v["updated_at"])] = (len(hits), sum(r["incentive_amount"] for r in hits))
    got = {(r.partner_id, r.version_updated_at): (r.relabelled_payments, int(r.relabelled_amount))
           for r in settlement.partner_version_conflicts(
               transactions(spark, pay_rows), partners(spark, version_rows), AS_OF).collect()}
    assert got == want and want


def test_volume_drift_flags_against_the_slot_median(spark):
    at = [ts(f"2025-06-{day:02d} 02:00:00") for day in range(1, 9)]
    log = load_log(spark, [
        {"expected_load_time": at[0], "load_timestamp": at[0], "record_count": 100},
        {"expected_load_time": at[1], "load_timestamp": at[1], "record_count": 90},
        {"expected_load_time": at[2], "load_timestamp": at[2], "record_count": 110},
        {"expected_load_time": at[3], "load_timestamp": at[3], "record_count": 0, "status": "FAILED"},
        {"expected_load_time": at[4], "load_timestamp": at[4], "record_count": 40},
        {"expected_load_time": at[5], "load_timestamp": at[5], "record_count": 250},
        {"expected_load_time": at[6], "load_timestamp": at[6], "record_count": None},
        {"expected_load_time": at[7], "load_timestamp": at[7], "record_count": 95},
        {"expected_load_time": ts("2025-06-08 14:00:00"), "load_timestamp": at[7], "record_count": 5},
        {"expected_load_time": at[7], "load_timestamp": at[7], "record_count": 5, "source_system": "CRM"},
    ])
    rows = settlement.load_volume_drift(log).collect()
    got = {r.load_id: (r.baseline_loads, r.baseline_records, r.drift_flag) for r in rows}
    assert got == {
        0: (0, None, "NO_BASELINE"), 1: (1, 100.0, "NO_BASELINE"), 2: (2, 95.0, "NO_BASELINE"),
        3: (3, 100.0, "DROP"), 4: (3, 100.0, "DROP"), 5: (4, 95.0, "SPIKE"),
        6: (5, 100.0, "NO_COUNT"), 7: (5, 100.0, "NORMAL"),
        8: (0, None, "NO_BASELINE"), 9: (0, None, "NO_BASELINE"),
    }
    assert [r.expected_load_time for r in rows] == sorted((r.expected_load_time for r in rows), reverse=True)


def test_pending_aging_uses_the_version_known_at_as_of(spark):
    pending = {"status": "PENDING", "incentive_amount": 10}
    txn = transactions(spark, [
        {"transaction_id": "A", **pending, "transaction_date": ts("2025-06-01 00:00:00"), "loaded_at": ts("2025-06-01 00:00:00")},
        {"transaction_id": "A", "status": "SETTLED", "transaction_date": ts("2025-06-01 00:00:00"),
         "loaded_at": ts("2025-06-20 00:00:00")},
        {"transaction_id": "B", "status": "SETTLED", "transaction_date": ts("2025-06-01 00:00:00"),
         "loaded_at": ts("2025-06-01 00:00:00")},
        {"transaction_id": "B", **pending, "transaction_date": ts("2025-06-01 00:00:00"), "loaded_at": ts("2025-07-01 00:00:00")},
        {"transaction_id": "C", **pending, "transaction_date": ts("2025-06-23 23:59:00"), "loaded_at": ts("2025-06-24 00:00:00")},
        {"transaction_id": "D", **pending, "transaction_date": ts("2025-06-22 00:00:00"), "loaded_at": ts("2025-06-24 00:00:00")},
        {"transaction_id": "E", **pending, "transaction_date": ts("2025-06-30 13:00:00"), "loaded_at": ts("2025-06-30 00:00:00")},
        {"transaction_id": "F", "status": "Pending", "transaction_date": ts("2025-06-22 00:00:00"),
         "loaded_at": ts("2025-06-24 00:00:00")},
        {"transaction_id": "G", **pending, "transaction_date": ts("2025-01-01 00:00:00"), "loaded_at": ts("2025-01-02 00:00:00")},
        {"transaction_id": "H", **pending, "transaction_date": ts("2025-05-01 00:00:00"), "loaded_at": ts("2025-05-02 00:00:00")},
        {"transaction_id": "H", **pending, "transaction_date": ts("2025-05-01 00:00:00"), "loaded_at": ts("2025-05-02 00:00:00")},
    ])
    rows = settlement.pending_settlement_aging(txn, AS_OF).collect()
    assert [tuple(r)[1:] for r in rows] == [(4, 40, 1, 1, 1, 1, 180)]
    assert rows[0].program_code == "PRG_A"


def test_gap_by_tier_uses_the_current_partner_version(spark):
    day = {"transaction_date": ts("2025-06-01 10:00:00")}
    txn = transactions(spark, [
        {"partner_id": "P1", **day, "settlement_date": ts("2025-06-09 09:00:00")},
        {"partner_id": "P1", **day, "settlement_date": ts("2025-06-03 09:00:00")},
        {"partner_id": "P1", **day, "settlement_date": None},
        {"partner_id": "P2", **day, "settlement_date": ts("2025-06-02 09:00:00")},
        {"partner_id": None, **day, "settlement_date": ts("2025-06-20 09:00:00")},
        {"partner_id": "P9", **day, "settlement_date": ts("2025-06-01 11:00:00")},
        {"partner_id": "P1", "transaction_date": ts("2025-01-01 10:00:00"), "settlement_date": ts("2025-03-01 10:00:00")},
    ])
    dims = partners(spark, [
        {"partner_id": "P1", "partner_tier": "Bronze", "updated_at": ts("2024-01-01 00:00:00")},
        {"partner_id": "P1", "partner_tier": "Gold", "updated_at": ts("2025-01-01 00:00:00")},
        {"partner_id": "P2", "partner_tier": None},
    ])
    got = [tuple(r) for r in settlement.settlement_gap_by_tier(txn, dims, AS_OF).collect()]
    assert got == [("Gold", 1, 3, 1, 33.33, 5, 8), (None, 2, 3, 1, 33.33, 6, 19)]
