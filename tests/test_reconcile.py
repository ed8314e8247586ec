"""Reconciliation labels, breaks, phantoms and the append-only audit log."""

from ledgerlens.operators import reconcile
from tests.builders import d, source, target

RUN = "2025-06-30"


def test_null_programs_on_both_sides_stay_apart(spark):
    s = source(spark, [{"transaction_id": "T1", "program_code": None, "incentive_amount": 10}])
    t = target(spark, [{"transaction_id": "T1", "program_code": None, "incentive_amount": 10}])
    rows = reconcile.recon_summary(s, t, RUN).collect()
    assert len(rows) == 2
    assert {r.reconciliation_status for r in rows} == {"MISSING_IN_TARGET"}
    assert all(r.count_variance is None and r.amount_variance is None for r in rows)


def test_summary_labels(spark):
    s = source(spark, [
        {"transaction_id": "1", "program_code": "M", "incentive_amount": 10},
        {"transaction_id": "2", "program_code": "V", "incentive_amount": 10},
        {"transaction_id": "3", "program_code": "S", "incentive_amount": 10},
        {"transaction_id": "4", "program_code": "N", "incentive_amount": None},
    ])
    t = target(spark, [
        {"transaction_id": "1", "program_code": "M", "incentive_amount": 10},
        {"transaction_id": "2", "program_code": "V", "incentive_amount": 11},
        {"transaction_id": "5", "program_code": "T", "incentive_amount": 10},
        {"transaction_id": "4", "program_code": "N", "incentive_amount": None},
    ])
    got = {r.program_code: r.reconciliation_status for r in reconcile.recon_summary(s, t, RUN).collect()}
    assert got == {"M": "MATCHED", "V": "VARIANCE", "S": "MISSING_IN_TARGET", "T": "MISSING_IN_SOURCE",
                   "N": "VARIANCE"}


def test_breaks_ignore_nulls_and_search_all_target_dates(spark):
    s = source(spark, [
        {"transaction_id": "A", "incentive_amount": 10, "status": "SETTLED"},
        {"transaction_id": "B", "incentive_amount": 10, "status": "SETTLED"},
        {"transaction_id": "C", "incentive_amount": 10, "status": "SETTLED"},
        {"transaction_id": "D", "incentive_amount": 10, "status": "SETTLED"},
        {"transaction_id": "E", "incentive_amount": 10, "status": "SETTLED"},
        {"transaction_id": "E", "incentive_amount": 10, "status": "SETTLED"},
    ])
    t = target(spark, [
        {"transaction_id": "A", "incentive_amount": None, "status": "SETTLED"},
        {"transaction_id": "B", "incentive_amount": 10, "status": "SETTLED", "report_date": d("2025-07-01")},
        {"transaction_id": "C", "incentive_amount": 12, "status": "PENDING"},
        {"transaction_id": "E", "incentive_amount": 10, "status": "settled"},
        {"transaction_id": "E", "incentive_amount": 10, "status": "settled"},
        {"transaction_id": "E", "incentive_amount": 10, "status": "SETTLED"},
    ])
    rows = reconcile.recon_record_breaks(s, t, RUN).collect()
    got = sorted((r.transaction_id, r.break_type) for r in rows)
    assert got == [("C", "AMOUNT_MISMATCH")] + [("D", "NOT_IN_TARGET")] + [("E", "STATUS_MISMATCH")] * 4
    assert [r.break_type for r in rows] == sorted(r.break_type for r in rows)
    c = [r for r in rows if r.transaction_id == "C"][0]
    assert str(c.amount_difference) == "-2.00"


def test_phantoms_search_all_source_dates(spark):
    s = source(spark, [{"transaction_id": "A", "incentive_amount": 1, "load_date": d("2025-06-01")}])
    t = target(spark, [{"transaction_id": "A", "incentive_amount": 1},
                       {"transaction_id": "Z", "incentive_amount": 1},
                       {"transaction_id": "Z", "incentive_amount": 1}])
    got = [(r.transaction_id, r.issue_type) for r in reconcile.recon_phantoms(s, t, RUN).collect()]
    assert got == [("Z", "PHANTOM_IN_TARGET")] * 2


def test_status_matrix_multiplies_duplicates(spark):
    s = source(spark, [{"transaction_id": "A", "incentive_amount": 1}] * 2 + [{"transaction_id": "B", "incentive_amount": 1}])
    t = target(spark, [{"transaction_id": "A", "incentive_amount": 1, "status": "PENDING"}] * 3)
    got = {(r.source_status, r.target_status, r.matched): r.pair_count
           for r in reconcile.recon_status_matrix(s, t, RUN).collect()}
    assert got == {("SETTLED", "PENDING", True): 6, ("SETTLED", None, False): 1}


def test_audit_log_appends_on_every_run(spark, scratch_dir):
    s = source(spark, [{"transaction_id": "A", "incentive_amount": 1}])
    t = target(spark, [{"transaction_id": "A", "incentive_amount": 1}])
    log = f"{scratch_dir}/audit"
    summary = reconcile.recon_summary(s, t, RUN)
    first = reconcile.recon_audit_append(summary, RUN, log).collect()
    second = reconcile.recon_audit_append(summary, RUN, log).collect()
    assert len(first) == 1 and len(second) == 2
    assert {r.run_date for r in second} == {d(RUN)}
    assert second[0] == second[1]


def test_month_end_window(spark):
    s = source(spark, [{"transaction_id": "A", "incentive_amount": 1, "load_date": d("2025-06-01")},
                       {"transaction_id": "B", "incentive_amount": 1, "load_date": d("2025-07-01")}])
    t = target(spark, [{"transaction_id": "A", "incentive_amount": 1, "report_date": d("2025-06-30")},
                       {"transaction_id": "B", "incentive_amount": 1, "report_date": d("2025-07-01")}])
    got = [(r.program_code, r.source_count, r.target_count, r.reconciliation_status)
           for r in reconcile.month_end_recon(s, t, "2025-06").collect()]
    assert got == [("PRG_A", 1, 1, "MATCHED")]


def test_break_aging_separates_late_copies_from_lost_rows(spark):
    s = source(spark, [
        {"transaction_id": "T1", "load_date": d("2025-06-28"), "incentive_amount": 1},
        {"transaction_id": "T2", "load_date": d("2025-06-28"), "incentive_amount": 1},
        {"transaction_id": "T3", "load_date": d("2025-06-28"), "incentive_amount": 1},
        {"transaction_id": "T4", "load_date": d("2025-06-28"), "incentive_amount": 1},
        {"transaction_id": "T5", "load_date": d("2025-06-28"), "incentive_amount": 1},
        *[{"transaction_id": "T7", "load_date": d("2025-06-29"), "incentive_amount": 1}] * 3,
        {"transaction_id": "T6", "load_date": d("2025-06-30"), "incentive_amount": 1},
        {"transaction_id": None, "load_date": d("2025-06-30"), "incentive_amount": 1},
        {"transaction_id": "T8", "load_date": d("2025-07-01"), "incentive_amount": 1},
    ])
    t = target(spark, [
        {"transaction_id": "T1", "report_date": d("2025-06-28"), "incentive_amount": 1},
        {"transaction_id": "T2", "report_date": d("2025-06-29"), "incentive_amount": 1},
        {"transaction_id": "T2", "report_date": d("2025-06-30"), "incentive_amount": 1},
        {"transaction_id": "T3", "report_date": d("2025-06-30"), "incentive_amount": 1},
        {"transaction_id": "T5", "report_date": d("2025-07-01"), "incentive_amount": 1},
        {"transaction_id": "T7", "report_date": d("2025-06-27"), "incentive_amount": 1},
        {"transaction_id": None, "report_date": d("2025-06-30"), "incentive_amount": 1},
    ])
    rows = reconcile.recon_break_aging(s, t, RUN).collect()
    got = {r.load_date: tuple(r)[1:] for r in rows}
    assert got == {
        d("2025-06-30"): (2, 0, 0, 0, 2, 100.0, None, 0, "AWAITING_COPY"),
        d("2025-06-29"): (3, 3, 0, 0, 0, 0.0, -2, 1, "CLEAR"),
        d("2025-06-28"): (5, 1, 1, 1, 2, 40.0, 2, 2, "LOST"),
    }
    assert [r.load_date for r in rows] == [d("2025-06-30"), d("2025-06-29"), d("2025-06-28")]


def test_health_counts_each_dates_label_and_picks_the_latest_worst_date(spark):
    s = source(spark, [
        {"transaction_id": "1", "program_code": "A", "incentive_amount": 10, "load_date": d("2025-06-01")},
        {"transaction_id": "2", "program_code": "A", "incentive_amount": 10, "load_date": d("2025-06-02")},
        {"transaction_id": "3", "program_code": "A", "incentive_amount": 10, "load_date": d("2025-06-03")},
        {"transaction_id": "4", "program_code": "B", "incentive_amount": 7, "load_date": d("2025-06-01")},
        {"transaction_id": "5", "program_code": "A", "incentive_amount": 99, "load_date": d("2025-07-01")},
    ])
    t = target(spark, [
        {"transaction_id": "1", "program_code": "A", "incentive_amount": 10, "report_date": d("2025-06-01")},
        {"transaction_id": "2", "program_code": "A", "incentive_amount": 5, "report_date": d("2025-06-02")},
        {"transaction_id": "3", "program_code": "A", "incentive_amount": 15, "report_date": d("2025-06-03")},
        {"transaction_id": "6", "program_code": "C", "incentive_amount": 1, "report_date": d("2025-06-05")},
    ])
    got = {r.program_code: tuple(r)[1:] for r in reconcile.recon_health_by_program(s, t).collect()}
    assert got == {
        "A": (3, 1, 2, 0, 0, 33.33, 10, d("2025-06-03"), 5),
        "B": (1, 0, 0, 1, 0, 0.0, None, d("2025-06-01"), None),
        "C": (1, 0, 0, 0, 1, 0.0, None, d("2025-06-05"), None),
    }
