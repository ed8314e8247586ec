"""SLA classification, dashboard histograms and the BI extract stages."""

import numpy as np

from ledgerlens.operators import dashboard, extract, sla
from tests.builders import cases, partners, programs, transactions, ts

AS_OF = "2025-06-30 12:00:00"


def test_sla_thresholds_match_exactly(spark):
    df = cases(spark, [
        {"priority": "P1", "resolution_hours": 4},
        {"priority": "P1", "resolution_hours": 5},
        {"priority": "p2", "resolution_hours": 500},
        {"priority": "P4", "resolution_hours": 500},
        {"priority": "P3", "resolution_hours": None},
        {"priority": None, "resolution_hours": 500},
    ])
    got = [(r.priority, r.sla_threshold, r.sla_status) for r in sla.sla_classify(df).collect()]
    assert got == [("P1", 4, "WITHIN_SLA"), ("P1", 4, "SLA_BREACH"), ("p2", None, "WITHIN_SLA"),
                   ("P4", None, "WITHIN_SLA"), ("P3", 72, "WITHIN_SLA"), (None, None, "WITHIN_SLA")]
    summary = sla.sla_breach_summary(df).first()
    assert (summary.total_cases, summary.sla_breaches, summary.breach_pct) == (6, 1, 16.7)
    by_priority = [(r.priority, r.total, r.breaches, r.breach_pct) for r in sla.sla_by_priority(df).collect()]
    assert by_priority == [("P1", 2, 1, 50.0), ("P3", 1, 0, 0.0), ("P4", 1, 0, 0.0), ("p2", 1, 0, 0.0)]


def test_empty_cases_give_null_share(spark):
    row = sla.sla_breach_summary(cases(spark, [{"priority": "P1"}]).where("1 = 0")).first()
    assert (row.total_cases, row.sla_breaches, row.breach_pct) == (0, 0, None)


def test_fixed_axis_keeps_absent_priority(spark):
    df = cases(spark, [{"priority": "P1", "resolution_hours": 9}, {"priority": "P3", "resolution_hours": 1},
                       {"priority": "P4", "resolution_hours": 1}])
    got = [(r.priority, r.breach_pct) for r in sla.sla_rate_by_priority(df).collect()]
    assert got == [("P1", 100.0), ("P2", None), ("P3", 0.0)]


def test_team_means_drop_null_team(spark):
    df = cases(spark, [{"priority": "P1", "resolution_hours": 1, "assigned_team": "B"},
                       {"priority": "P1", "resolution_hours": 2, "assigned_team": "B"},
                       {"priority": "P1", "resolution_hours": 2, "assigned_team": None},
                       {"priority": "P1", "resolution_hours": None, "assigned_team": "A "}])
    got = [(r.assigned_team, r.avg_res_hours) for r in dashboard.avg_resolution_by_team(df).collect()]
    assert got == [("A ", None), ("B", 1.5)]


def _hist_rows(spark, values):
    txn = transactions(spark, [{"incentive_amount": v, "transaction_date": ts("2025-06-01 10:00:00")} for v in values])
    return dashboard.amount_histogram(txn).collect()


def _brute_force_bins(values, bins=40):
    """The binning rule written out: edge i = i*((hi-lo)/bins)+lo in double precision, edge ``bins`` is hi, bins are
    [edge(b-1), edge(b)) and the last one also holds hi."""
    xs = [v for v in values if v is not None]
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [i * ((hi - lo) / bins) + lo for i in range(bins)] + [hi]
    counts = [0] * bins
    for x in xs:
        for b in range(bins):
            if edges[b] <= x < edges[b + 1] or (b == bins - 1 and x == hi):
                counts[b] += 1
                break
    return counts, edges


def test_histogram_values_on_edges_start_the_next_bin(spark):
    values = [round(i * 0.01, 2) for i in range(401)]
    rows = _hist_rows(spark, values)
    counts, edges = _brute_force_bins(values)
    assert [r.frequency for r in rows] == counts
    assert [r.bin_lower for r in rows] == edges[:-1] and [r.bin_upper for r in rows] == edges[1:]
    assert [r.bin for r in rows] == list(range(1, 41))
    assert sum(counts) == len(values)
    # Edge 3 is 0.30000000000000004 in double precision, so 0.30 still falls in bin 3.
    assert rows[2].frequency == 11 and rows[3].frequency == 9


def test_histogram_of_constant_column_is_widened(spark):
    rows = _hist_rows(spark, [7.0, 7.0, None])
    counts, edges = np.histogram(np.array([7.0, 7.0]), bins=40)
    assert [r.frequency for r in rows] == counts.tolist()
    assert rows[0].bin_lower == 6.5 and rows[-1].bin_upper == 7.5
    assert sum(r.frequency for r in rows) == 2 and rows[0].mean_value == 7.0


def test_histogram_matches_numpy_off_the_edges(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in np.round(rng.normal(5000, 1200, 300), 2)] + [95000.0, -3000.0]
    rows = _hist_rows(spark, values)
    counts, _ = np.histogram(np.array(values), bins=40)
    assert [r.frequency for r in rows] == counts.tolist() == _brute_force_bins(values)[0]


def test_week_starts_on_sunday_and_month_names(spark):
    txn = transactions(spark, [{"transaction_date": ts("2024-01-01 10:00:00"), "settlement_date": None},
                               {"transaction_date": ts("2024-01-07 10:00:00"), "settlement_date": ts("2024-01-09 01:00:00")}])
    rows = extract.date_dimensions(txn, "2025-06-30 12:00:00", years=2).collect()
    got = [(str(r.week_start), r.txn_month_name, r.txn_quarter, r.days_to_settle) for r in rows]
    assert got == [("2023-12-31", "January", 1, None), ("2024-01-07", "January", 1, 2)]


def test_settlement_tiers(spark):
    gaps = [-1, 3, 4, 7, 8, 14, 15, None]
    base = spark.createDataFrame([(g,) for g in gaps], "days_to_settle INT")
    got = [r.settlement_tier for r in extract.settlement_tier(base).collect()]
    assert got == ["On-Time", "On-Time", "Slight Delay", "Slight Delay", "Delayed", "Delayed",
                   "Critical Delay", "Critical Delay"]


def test_bi_extract_keeps_unmatched_rows(spark):
    when = ts("2025-06-10 10:00:00")
    txn = transactions(spark, [
        {"partner_id": "INACTIVE", "program_code": "ZERO", "incentive_amount": 50, "transaction_date": when,
         "settlement_date": ts("2025-06-11 10:00:00")},
        {"partner_id": "ACTIVE", "program_code": None, "incentive_amount": 20, "transaction_date": when},
        {"partner_id": "ACTIVE", "program_code": "REAL", "incentive_amount": 30, "transaction_date": when,
         "status": "ERROR"},
        {"partner_id": "ACTIVE", "program_code": "REAL", "incentive_amount": 1, "transaction_date": ts("2021-01-01 00:00:00")},
    ])
    dims = partners(spark, [{"partner_id": "INACTIVE", "active_flag": 0}, {"partner_id": "ACTIVE", "partner_tier": "Silver"}])
    progs = programs(spark, [{"program_code": "ZERO", "budget_amount": 0}, {"program_code": "REAL", "budget_amount": 400}])
    rows = {(r.partner_id, r.program_code): r for r in extract.bi_extract(txn, dims, progs, AS_OF).collect()}
    assert len(rows) == 3
    inactive = rows[("INACTIVE", "ZERO")]
    assert inactive.partner_tier is None and inactive.budget_utilization_pct is None
    assert inactive.monthly_txn_count == 1 and inactive.settlement_tier == "On-Time"
    no_program = rows[("ACTIVE", None)]
    assert no_program.monthly_txn_count is None and no_program.partner_tier == "Silver"
    real = rows[("ACTIVE", "REAL")]
    assert (real.monthly_error_count, real.budget_utilization_pct, real.settlement_tier) == (1, 7.5, "Critical Delay")
    assert list(extract.bi_extract(txn, dims, progs, AS_OF).columns) == extract.BI_EXTRACT_COLUMNS


def test_monthly_status_amounts(spark):
    when = ts("2025-06-10 10:00:00")
    txn = transactions(spark, [
        {"program_code": "A", "status": "SETTLED", "incentive_amount": None, "transaction_date": when},
        {"program_code": "B", "status": "SETTLED", "incentive_amount": 5, "transaction_date": when, "partner_id": "X"},
        {"program_code": "B", "status": "settled", "incentive_amount": 7, "transaction_date": when, "partner_id": "X"},
        {"program_code": "B", "status": "PENDING", "incentive_amount": 1, "transaction_date": when, "partner_id": None},
    ])
    rows = {r.program_code: r for r in extract.monthly_metrics(extract.date_dimensions(txn, AS_OF)).collect()}
    # Every row of A is settled with no amount: its settled sum is NULL, the pending sum 0.
    assert rows["A"].settled_amount is None and str(rows["A"].pending_amount) == "0.00"
    assert rows["A"].total_incentive is None
    b = rows["B"]
    assert (str(b.settled_amount), str(b.pending_amount), b.active_partners, b.transaction_count) == ("5.00", "1.00", 1, 3)


def test_budget_utilization_is_per_month(spark):
    monthly = spark.createDataFrame(
        [("A", 2025, 5, 100), ("A", 2025, 6, 50), ("Z", 2025, 6, 10), ("N", 2025, 6, 10)],
        "program_code STRING, txn_year INT, txn_month INT, total_incentive INT",
    ).selectExpr("program_code", "txn_year", "txn_month", "CAST(total_incentive AS DECIMAL(28,2)) AS total_incentive")
    progs = programs(spark, [{"program_code": "A", "budget_amount": 300}, {"program_code": "Z", "budget_amount": 0}])
    got = {(r.program_code, r.txn_month): r.budget_utilization_pct
           for r in extract.budget_utilization(monthly, progs).collect()}
    assert got == {("A", 5): 33.33, ("A", 6): 16.67, ("Z", 6): None, ("N", 6): None}


def test_open_backlog_counts_cases_past_their_sla(spark):
    from ledgerlens.operators import sla as sla_ops

    team = {"assigned_team": "Team A"}
    rows = cases(spark, [
        {"case_id": "C1", "priority": "P1", "status": "Open", "created_date": ts("2025-06-30 07:00:00"), **team},
        {"case_id": "C1", "priority": "P1", "status": "Open", "created_date": ts("2025-06-30 07:00:00"), **team},
        {"case_id": "C2", "priority": "P1", "status": "Open", "created_date": ts("2025-06-30 08:00:00"), **team},
        {"case_id": "C3", "priority": "P1", "status": "Escalated", "created_date": ts("2025-06-30 08:30:00"), **team},
        {"case_id": "C4", "priority": "P1", "status": "Resolved", "created_date": ts("2025-06-01 08:00:00"), **team},
        {"case_id": "C5", "priority": "P1", "status": "Open", "created_date": ts("2025-07-01 08:00:00"), **team},
        {"case_id": "C6", "priority": "p2", "status": "Open", "created_date": ts("2024-01-01 08:00:00"), **team},
    ])
    got = [tuple(r) for r in sla_ops.open_case_backlog(rows, "2025-06-30 12:00:00").collect()]
    assert got == [("P1", "Team A", 3, 1, 1, 33.33, 5), ("p2", "Team A", 1, 0, 0, 0.0, 13108)]


def test_budget_burn_runs_a_total_against_the_whole_budget(spark):
    rows = [
        {"program_code": "A", "transaction_date": ts("2025-01-10 10:00:00"), "incentive_amount": 40},
        {"program_code": "A", "transaction_date": ts("2025-01-11 10:00:00"), "incentive_amount": 10, "status": "ERROR"},
        {"program_code": "A", "transaction_date": ts("2025-02-15 23:00:00"), "incentive_amount": 30, "status": "PENDING"},
        {"program_code": "A", "transaction_date": ts("2025-02-16 00:00:00"), "incentive_amount": 20},
        {"program_code": "A", "transaction_date": ts("2025-03-01 10:00:00"), "incentive_amount": 30},
        {"program_code": "A", "transaction_date": ts("2025-03-02 10:00:00"), "incentive_amount": 99, "status": "settled"},
        {"program_code": "A", "transaction_date": None, "incentive_amount": 99},
        {"program_code": "Z", "transaction_date": ts("2025-01-05 10:00:00"), "incentive_amount": 5},
    ]
    progs = programs(spark, [{"program_code": "A", "start_date": ts("2025-01-01 00:00:00").date(),
                              "end_date": ts("2025-02-15 00:00:00").date(), "budget_amount": 100}])
    got = [tuple(r) for r in extract.budget_burn(transactions(spark, rows), progs).collect()]
    assert [(p, y, m, float(a), float(o), float(c), None if b is None else float(b), pct, over)
            for p, y, m, a, o, c, b, pct, over in got] == [
        ("A", 2025, 1, 40.0, 0.0, 40.0, 100.0, 40.0, False),
        ("A", 2025, 2, 50.0, 20.0, 90.0, 100.0, 90.0, False),
        ("A", 2025, 3, 30.0, 30.0, 120.0, 100.0, 120.0, True),
        ("Z", 2025, 1, 5.0, 0.0, 5.0, None, None, False),
    ]
