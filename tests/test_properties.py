"""Properties that hold for any input: self-reconciliation, bin totals, partitioning independence."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import dashboard, extract, reconcile
from ledgerlens.sources import schemas
from tests.builders import d, frame, transactions, ts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

amounts = st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=2, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), amounts), min_size=1, max_size=30))
def test_a_table_reconciles_with_itself(spark, rows):
    data = [{"transaction_id": f"T{i}", "partner_id": "P", "program_code": p, "incentive_amount": a,
             "status": "SETTLED", "load_date": d("2025-06-30"), "report_date": d("2025-06-30")}
            for i, (p, a) in enumerate(rows)]
    src = frame(spark, schemas.EDL_TRANSACTIONS, data)
    tgt = frame(spark, schemas.REPORTING_TRANSACTIONS, data)
    summary = reconcile.recon_summary(src, tgt, "2025-06-30").collect()
    assert {r.reconciliation_status for r in summary} == {"MATCHED"}
    assert reconcile.recon_record_breaks(src, tgt, "2025-06-30").count() == 0
    assert reconcile.recon_phantoms(src, tgt, "2025-06-30").count() == 0


@SETTINGS
@given(st.lists(st.one_of(st.none(), amounts), min_size=1, max_size=60))
def test_histogram_counts_every_known_value_once(spark, values):
    txn = transactions(spark, [{"incentive_amount": v, "transaction_date": ts("2025-06-01 10:00:00")} for v in values])
    rows = dashboard.amount_histogram(txn).collect()
    assert len(rows) == 40
    assert sum(r.frequency for r in rows) == sum(v is not None for v in values)
    for lower, upper in zip(rows, rows[1:]):
        assert lower.bin_upper == upper.bin_lower


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["P1", "P2", None]), amounts),
                min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_the_extract(spark, rows, parts):
    txn = transactions(spark, [{"program_code": p, "partner_id": q, "incentive_amount": a,
                                "transaction_date": ts("2025-01-01 10:00:00"),
                                "settlement_date": ts("2025-01-09 10:00:00")} for p, q, a in rows])
    base = extract.date_dimensions(txn, "2025-06-30 12:00:00")
    one = Counter(tuple(r) for r in extract.monthly_metrics(base).collect())
    spread = extract.monthly_metrics(extract.date_dimensions(txn.repartition(parts), "2025-06-30 12:00:00"))
    assert Counter(tuple(r) for r in spread.collect()) == one


days_june = st.integers(min_value=20, max_value=30).map(lambda day: d(f"2025-06-{day:02d}"))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["T1", "T2", "T3", "T4", None]), days_june), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["T1", "T2", "T3", "T5", None]), days_june), max_size=25))
def test_break_aging_equals_a_row_by_row_count(spark, src_rows, tgt_rows):
    from ledgerlens.operators import reconcile as rc

    run = d("2025-06-28")
    src = frame(spark, schemas.EDL_TRANSACTIONS, [
        {"transaction_id": t, "status": "S", "load_date": day} for t, day in src_rows])
    tgt = frame(spark, schemas.REPORTING_TRANSACTIONS, [
        {"transaction_id": t, "status": "S", "report_date": day} for t, day in tgt_rows])
    want = {}
    for t, day in src_rows:
        if day > run:
            continue
        copies = [c for u, c in tgt_rows if t is not None and u == t and c <= run]
        lag = (min(copies) - day).days if copies else None
        row = want.setdefault(day, [0, 0, 0, 0, 0])
        row[0] += 1
        if lag is None:
            row[4] += 1
        else:
            row[1 if lag <= 0 else 2 if lag == 1 else 3] += 1
    got = {r.load_date: [r.source_rows, r.copied_same_day, r.copied_next_day, r.copied_later, r.still_missing]
           for r in rc.recon_break_aging(src, tgt, run).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["CRM", "HPOM"]), st.sampled_from([2, 14]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
                          st.sampled_from(["SUCCESS", "SUCCESS", "FAILED", None])), min_size=1, max_size=40))
def test_volume_drift_baseline_equals_a_trailing_median(spark, loads):
    import statistics
    from datetime import datetime, timedelta

    from ledgerlens.operators import settlement

    rows = [{"load_id": i, "source_system": system, "record_count": count, "status": status,
             "expected_load_time": datetime(2025, 6, 1, hour) + timedelta(days=i // 3),
             "load_timestamp": datetime(2025, 6, 1, hour) + timedelta(days=i // 3)}
            for i, (system, hour, count, status) in enumerate(loads)]
    want = {}
    for r in rows:
        slot = sorted((x for x in rows if (x["source_system"], x["expected_load_time"].hour)
                       == (r["source_system"], r["expected_load_time"].hour)),
                      key=lambda x: (x["expected_load_time"], x["load_id"]))
        at = slot.index(r)
        ok = [x["record_count"] for x in slot[max(0, at - 7):at]
              if x["status"] == "SUCCESS" and x["record_count"] is not None]
        want[r["load_id"]] = (len(ok), float(statistics.median(ok)) if ok else None)
    got = {r.load_id: (r.baseline_loads, r.baseline_records)
           for r in settlement.load_volume_drift(frame(spark, schemas.EDL_LOAD_LOG, rows)).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(min_value=1, max_value=12),
                          st.sampled_from(["SETTLED", "PENDING", "ERROR"]), amounts), min_size=1, max_size=40))
def test_budget_burn_running_total_ends_at_the_whole_spend(spark, rows):
    from collections import defaultdict

    txn = transactions(spark, [{"program_code": p, "status": s, "incentive_amount": a,
                                "transaction_date": ts(f"2024-{m:02d}-15 10:00:00")} for p, m, s, a in rows])
    progs = frame(spark, schemas.PROGRAMS, [{"program_code": "A", "budget_amount": Decimal("1000.00")}])
    got = extract.budget_burn(txn, progs).collect()
    spend = defaultdict(Decimal)
    for p, m, s, a in rows:
        if p is not None and s in ("SETTLED", "PENDING"):
            spend[p] += a
    last = {}
    running = defaultdict(Decimal)
    for r in got:
        running[r.program_code] += r.monthly_spend
        assert r.cumulative_spend == running[r.program_code]
        last[r.program_code] = r.cumulative_spend
    assert last == dict(spend)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.lists(st.tuples(
    st.integers(min_value=0, max_value=40), st.sampled_from(["PENDING", "SETTLED"]),
    st.integers(min_value=0, max_value=200)), min_size=1, max_size=3, unique_by=lambda v: v[0])),
    min_size=1, max_size=15))
def test_pending_aging_equals_a_per_payment_count(spark, payments):
    from datetime import timedelta

    from ledgerlens.operators import settlement

    as_of = ts("2025-06-30 12:00:00")
    rows, want = [], {}
    for i, (program, versions) in enumerate(payments):
        for load_day, status, age in versions:
            rows.append({"transaction_id": f"T{i}", "program_code": program, "status": status,
                         "loaded_at": ts("2025-06-01 00:00:00") + timedelta(days=load_day),
                         "transaction_date": as_of - timedelta(days=age) + timedelta(days=5)})
        known = [r for r in rows if r["transaction_id"] == f"T{i}" and r["loaded_at"] <= as_of]
        if not known:
            continue
        latest = max(known, key=lambda r: r["loaded_at"])
        if latest["status"] == "PENDING" and latest["transaction_date"] <= as_of:
            waited = (as_of.date() - latest["transaction_date"].date()).days
            counts = want.setdefault(program, [0, 0, 0, 0, 0])
            counts[0] += 1
            counts[1 if waited <= 7 else 2 if waited <= 30 else 3 if waited <= 90 else 4] += 1
    got = {r.program_code: [r.pending_payments, r.age_0_7_days, r.age_8_30_days, r.age_31_90_days,
                            r.age_over_90_days]
           for r in settlement.pending_settlement_aging(transactions(spark, rows), as_of).collect()}
    assert got == want
