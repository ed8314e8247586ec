"""Jobs over payment versions: against their SQL statements, and over small tables made up for the tests."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import payments
from ledgerlens.operators.current_state import current_transactions
from ledgerlens.operators.history import in_force, version_history
from ledgerlens.operators.sql import reference_sql
from ledgerlens.operators.workload import team_workload_daily
from ledgerlens.plans import dated_results, payment_jobs, recon_rerun, upkeep
from ledgerlens.sources import schemas
from ledgerlens.sources.sinks import read_published
from ledgerlens.sources.tables import load
from ledgerlens.streaming import revisions
from tests.builders import cases, d, frame, money, partners, transactions, ts
from tests.oracle import assert_same_rows, duck

JOBS = {
    "partner_history": payment_jobs.partner_history_job,
    "revision_breaks": revisions.stream_revision_recon,
    "team_workload_daily": payment_jobs.team_workload_daily,
    "payments_upkeep_log": upkeep.current_state_upkeep_job,
    "recon_reruns": recon_rerun.recon_rerun_job,
    "failed_rules": payment_jobs.quality_gate_job,
    "duplicate_payment_candidates": payment_jobs.duplicate_payment_candidates,
    "settlement_causes": payment_jobs.settlement_cause_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_its_sql_statement(spark, data_dir, name):
    assert assert_same_rows(JOBS[name](spark, data_dir), duck(data_dir), reference_sql(name))
    odd = os.path.join(os.path.dirname(data_dir), "odd")
    if os.path.isdir(odd):
        assert_same_rows(JOBS[name](spark, odd), duck(odd), reference_sql(name))


def test_payments_meet_the_version_in_force(spark):
    history = version_history(partners(spark, [
        {"partner_id": "A", "updated_at": ts("2025-01-01 00:00:00")}, {"partner_id": "A", "updated_at": ts("2025-03-10 12:00:00")},
        {"partner_id": "A", "updated_at": ts("2025-03-10 12:00:00")}, {"partner_id": "B", "updated_at": ts("2025-02-01 00:00:00")}]), "partner_id", "updated_at")
    times = ["2024-12-31 23:59:59", "2025-01-01 00:00:00", "2025-03-10 11:59:59", "2025-03-10 12:00:00", "2026-01-01 00:00:00"]
    txn = transactions(spark, [{"partner_id": "A", "transaction_date": ts(t)} for t in times]
                       + [{"partner_id": p, "transaction_date": t} for p, t in (("a", ts(times[1])), (None, ts(times[1])), ("B", None), ("B", ts(times[1])))])
    got = {r.transaction_id: r.valid_from for r in in_force(txn, history, "partner_id", "transaction_date").collect()}
    assert [got[f"TX{n:012d}"] for n in range(9)] == [None, ts(times[1]), ts(times[1]), ts(times[3]), ts(times[3]), None, None, None, None]


def test_history_and_uncredited_payments_are_written(spark, data_dir, scratch_dir):
    result = payment_jobs.partner_history_job(spark, data_dir, scratch_dir)
    written = read_published(spark, f"{scratch_dir}/partner_history")
    assert {"partner_name", "country", "eligibility_end_date"} <= set(written.columns) and written.count() == result.count()
    left = read_published(spark, f"{scratch_dir}/uncredited_payments")
    everything = current_transactions(load(spark, data_dir, "transactions")).count()
    assert left.columns == schemas.TRANSACTIONS.fieldNames()
    assert 0 < left.count() == everything - result.agg(F.sum("payment_count")).first()[0]


def test_workload_counts_every_day_touched(spark):
    rows = [{"created_date": ts("2025-06-01 22:00:00"), "resolution_hours": 2, "priority": "P1"},      # ends at midnight
            {"created_date": ts("2025-06-01 08:00:00"), "resolution_hours": 40, "priority": "P2"},     # two days, breached
            {"created_date": ts("2025-06-04 08:00:00"), "resolution_hours": None, "status": "Resolved"},
            {"created_date": ts("2025-06-05 08:00:00"), "resolution_hours": None, "status": "Open"},
            {"created_date": ts("2025-06-09 08:00:00"), "resolution_hours": 1}]
    got = team_workload_daily(cases(spark, rows), "2025-06-07 12:00:00").orderBy("day").collect()
    assert [(r.day.day, r.cases_in_progress, r.cases_opened, r.opened_breached) for r in got] == \
        [(1, 2, 2, 1), (2, 1, 0, 0), (4, 1, 1, 0), (5, 1, 1, 0), (6, 1, 0, 0), (7, 1, 0, 0)]


def test_gate_keeps_every_payment_in_one_place(spark, data_dir, scratch_dir):
    for _ in range(2):
        failed = payment_jobs.quality_gate_job(spark, data_dir, out_dir=scratch_dir)
        passed, held = payment_jobs.passed_payments(spark, scratch_dir), payment_jobs.held_payments(spark, scratch_dir)
        everything = current_transactions(load(spark, data_dir, "transactions"))
        assert passed.columns == everything.columns
        both = passed.select("transaction_id").union(held.select("transaction_id"))
        assert both.count() == both.distinct().count() == everything.count()
        assert failed.select("transaction_id").distinct().count() == held.count() > 0


def test_rules_and_causes_on_hand_written_rows(spark):
    txn = transactions(spark, [
        {"partner_id": "P1", "transaction_date": ts("2025-06-01 00:00:00"), "status": "PENDING "},
        {"partner_id": "p1", "transaction_date": None}, {"partner_id": "P1", "transaction_date": ts("2025-06-01 00:00:00")}])
    got = payments.failed_rules(txn, partners(spark, [{"partner_id": "P1"}, {"partner_id": None}]), "2025-06-30").orderBy("transaction_id").collect()
    assert [r.failed_rules for r in got] == [["UNEXPECTED_STATUS"], ["MISSING_FIELD", "ORPHAN_PARTNER"], []]

    dates = {"transaction_date": ts("2025-06-01 12:00:00"), "settlement_date": ts("2025-06-09 00:00:00"), "status": "PENDING"}
    late = transactions(spark, [
        {"transaction_id": "A", **dates, "loaded_at": ts("2025-06-02 00:00:00"), "status": "ERROR"}, {"transaction_id": "A", **dates},
        {"transaction_id": "B", **dates}, {"transaction_id": "C", **dates, "partner_id": "P2"},
        {"transaction_id": "D", **dates, "partner_id": "P3"}, {"transaction_id": "E", **dates, "partner_id": None}])
    dims = partners(spark, [{"partner_id": "P1"}, {"partner_id": "P2", "eligibility_start_date": d("2025-06-02")},
                            {"partner_id": "P3", "eligibility_end_date": d("2025-06-01")}])
    assert {r.transaction_id: r.cause for r in payments.settlement_causes(late, dims, "2025-06-30").collect()} == \
        {"A": "PROCESSING", "B": "LATE_SOURCE", "C": "BEFORE_ELIGIBILITY", "D": "AFTER_ELIGIBILITY", "E": "UNKNOWN_PARTNER"}


def test_double_payments_on_hand_written_rows(spark):
    day = {"transaction_date": ts("2025-06-01 08:00:00")}
    txn = transactions(spark, [{"transaction_id": "A", **day}, {"transaction_id": "A", **day, "incentive_amount": 5, "loaded_at": ts("2025-01-01 00:00:00")},
                               {"transaction_id": "B", **day, "incentive_amount": 7}, {"transaction_id": "C", **day, "program_code": None}])
    manual = transactions(spark, [{"transaction_id": "M", "partner_id": " p1 ", "transaction_date": ts("2025-06-01 23:00:00")},
                                  {"transaction_id": "B", **day}, {"transaction_id": "N", **day, "program_code": None}])
    got = payments.duplicate_payment_candidates(txn, manual).collect()
    assert {(r.transaction_id, r.partner_id, r.payment_count) for r in got} == {("A", "P1", 3), ("B", "P1", 3), ("M", "P1", 3)}


def test_causes_are_counted_per_program(spark, data_dir, scratch_dir):
    causes = payment_jobs.settlement_cause_job(spark, data_dir, out_dir=scratch_dir)
    assert read_published(spark, f"{scratch_dir}/causes_by_program").agg(F.sum("payment_count")).first()[0] == causes.count()


def test_upkeep_goes_on_after_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    applied, apply = [], upkeep.apply_batch

    def stop_at_second(spark, table, month, batch):
        if len(applied) == 1:
            raise RuntimeError("stopped")
        applied.append(month)
        apply(spark, table, month, batch)

    monkeypatch.setattr(upkeep, "apply_batch", stop_at_second)
    with pytest.raises(RuntimeError):
        upkeep.current_state_upkeep_job(spark, data_dir, dest=scratch_dir)
    assert upkeep.read_log(spark, scratch_dir).count() == 1
    # A batch that was written but never logged is invisible.
    load(spark, data_dir, "transactions").where("transaction_id < 'TX000000000100'").withColumn("status", F.lit("LOST")) \
        .write.parquet(f"{scratch_dir}/changes/part=9-unlogged")
    monkeypatch.setattr(upkeep, "apply_batch", apply)
    for _ in range(2):
        log = upkeep.current_state_upkeep_job(spark, data_dir, dest=scratch_dir)
        assert_same_rows(log, duck(data_dir), reference_sql("payments_upkeep_log"))
    table, want = upkeep.read_payments(spark, scratch_dir), current_transactions(load(spark, data_dir, "transactions"))
    assert table.count() == want.count() and table.exceptAll(want).count() == 0


def test_reruns_replace_changed_dates_only_and_finish_after_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    writes, write = [], dated_results.write_new

    def stop_at_third(df, path, partition_by):
        if len(writes) == 2:
            raise RuntimeError("stopped")
        writes.append(path)
        write(df, path, partition_by)

    options = {"dest": scratch_dir, "dates_per_write": 5}
    monkeypatch.setattr(dated_results, "write_new", stop_at_third)
    with pytest.raises(RuntimeError):
        recon_rerun.recon_rerun_job(spark, data_dir, **options)
    monkeypatch.setattr(dated_results, "write_new", write)
    for _ in range(2):
        rows = assert_same_rows(recon_rerun.recon_rerun_job(spark, data_dir, **options), duck(data_dir), reference_sql("recon_reruns"))
    again = {r[1] for r in rows if r[0] == 2}
    want = {r[1:] for r in rows if r[0] == 2 or r[1] not in again}
    assert {tuple(r) for r in dated_results.read_current(spark, scratch_dir).collect()} == want


def test_a_moved_payment_changes_both_dates(spark):
    versions = transactions(spark, [
        {"transaction_id": "A", "transaction_date": ts("2025-06-01 08:00:00"), "loaded_at": ts("2025-06-02 00:00:00")},
        {"transaction_id": "A", "transaction_date": ts("2025-06-03 08:00:00"), "loaded_at": ts("2025-06-25 00:00:00")},
        {"transaction_id": "B", "transaction_date": ts("2025-06-05 08:00:00"), "loaded_at": ts("2025-06-06 00:00:00")}])
    held = recon_rerun.snapshots(versions, ["2025-06-24", "2025-06-30"])
    assert {r.run_date for r in recon_rerun.changed_dates(held, 1, F.lit(True)).collect()} == {d("2025-06-01"), d("2025-06-03")}


def test_revisions_withdraw_breaks_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)

    def land(side, name, *rows):
        schema = schemas.TRANSACTIONS if side == "source" else schemas.REPORTING_ARRIVALS
        filled = [{"transaction_id": i, "transaction_date": ts("2025-05-01 00:00:00"), "incentive_amount": money(a), "status": s, "loaded_at": ts(f"2025-05-{day:02d}")}
                  for i, a, s, day in rows]
        pq.write_table(frame(spark, schema, filled).toArrow(), os.path.join(landing, f"{side}-{name}.parquet"))

    def breaks():
        found = revisions.stream_revision_recon(spark, landing, work_dir=os.path.join(scratch_dir, "work"),
                                                source_glob="source-*.parquet", target_glob="target-*.parquet", max_files_per_trigger=1)
        return {r.transaction_id: r.break_type for r in found.collect()}

    land("source", 1, ("A", 10, "PENDING", 2), ("B", 5, "SETTLED", 2), ("C", None, "ERROR", 2))
    land("target", 1, ("B", 6, "SETTLED", 3), ("C", 1, "ERROR", 3), ("D", 1, "ERROR", 3))
    assert breaks() == {"A": "NOT_IN_TARGET", "B": "AMOUNT_MISMATCH", "D": "PHANTOM_IN_TARGET"}
    land("target", 2, ("A", 10, "SETTLED", 4), ("B", 5, "SETTLED", 5))
    assert breaks() == {"A": "STATUS_MISMATCH", "D": "PHANTOM_IN_TARGET"}
    land("target", 3, ("B", 9, "ERROR", 1))
    land("source", 2, ("A", 10, "SETTLED", 6))
    assert breaks() == {"D": "PHANTOM_IN_TARGET"}


def test_an_empty_table_passes_the_gate(spark, scratch_dir):
    for name in ("transactions", "partners"):
        frame(spark, schemas.TABLE_SCHEMAS[name], []).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    assert payment_jobs.quality_gate_job(spark, f"{scratch_dir}/in", out_dir=f"{scratch_dir}/out").count() == 0
    assert payment_jobs.partner_history_job(spark, f"{scratch_dir}/in").count() == 0
