"""Current-state tables: latest version wins, merges are idempotent, schemas are checked."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import current_state as cs
from ledgerlens.plans import current_state as plans
from ledgerlens.plans import dated_results, jobs
from ledgerlens.plans.jobs import recon_backfill_job
from ledgerlens.sources import schemas
from ledgerlens.sources.sinks import read_published
from ledgerlens.sources.tables import SchemaMismatchError, load, read_table
from tests import builders
from tests.builders import transactions, ts


def test_latest_version_wins_and_repeats_collapse(spark):
    txn = transactions(spark, [
        {"transaction_id": "A", "status": "PENDING", "loaded_at": ts("2025-06-01 00:00:00")},
        {"transaction_id": "A", "status": "SETTLED", "loaded_at": ts("2025-06-03 00:00:00")},
        {"transaction_id": "A", "status": "SETTLED", "loaded_at": ts("2025-06-03 00:00:00")},
        {"transaction_id": "B", "status": "ERROR", "loaded_at": ts("2025-06-02 00:00:00")},
    ])
    got = {r.transaction_id: r.status for r in cs.current_transactions(txn).collect()}
    assert got == {"A": "SETTLED", "B": "ERROR"}


def test_merge_never_lets_an_older_version_win(spark, scratch_dir):
    table = f"{scratch_dir}/current"
    newer = transactions(spark, [{"transaction_id": "A", "status": "SETTLED", "loaded_at": ts("2025-06-05 00:00:00")}])
    older = transactions(spark, [{"transaction_id": "A", "status": "PENDING", "loaded_at": ts("2025-06-01 00:00:00")},
                                 {"transaction_id": "B", "status": "PENDING", "loaded_at": ts("2025-06-01 00:00:00")}])
    plans.merge_into(spark, table, newer, "transaction_id", "loaded_at")
    first = sorted(tuple(r) for r in plans.merge_into(spark, table, older, "transaction_id", "loaded_at").collect())
    again = sorted(tuple(r) for r in plans.merge_into(spark, table, older, "transaction_id", "loaded_at").collect())
    assert first == again
    assert {r[0]: r[6] for r in first} == {"A": "SETTLED", "B": "PENDING"}


def test_merge_equals_ingest_of_everything(spark, data_dir, scratch_dir):
    merged = plans.transactions_merge(spark, data_dir, dest=f"{scratch_dir}/merge")
    whole = cs.current_transactions(load(spark, data_dir, "transactions"))
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_ingest_writes_quarantine(spark, data_dir, scratch_dir):
    dest = f"{scratch_dir}/ingest"
    table = plans.transactions_ingest(spark, data_dir, dest=dest)
    quarantine = read_published(spark, f"{dest}/quarantine")
    assert table.select("transaction_id").distinct().count() == table.count()
    assert quarantine.count() == cs.missing_critical(table).count() > 0


def test_cases_ingest_collapses_repeats(spark, data_dir, scratch_dir):
    dest = f"{scratch_dir}/cases"
    table = plans.cases_ingest(spark, data_dir, dest=dest)
    raw = load(spark, data_dir, "cases")
    assert table.count() == raw.select("case_id").distinct().count()
    quarantine = read_published(spark, f"{dest}/quarantine")
    assert quarantine.where(F.col("priority").isin("P1", "P2", "P3")).count() == 0
    assert quarantine.where(F.col("priority").isNull()).count() > 0


def test_partner_dimension_is_unique(spark, data_dir, scratch_dir):
    dim = plans.partners_merge(spark, data_dir, dest=f"{scratch_dir}/partners")
    assert dim.count() == dim.select("partner_id").distinct().count()


def test_declared_schema_mismatch_fails(spark, data_dir):
    with pytest.raises(SchemaMismatchError):
        read_table(spark, f"{data_dir}/cases.parquet", schemas.TRANSACTIONS)


def _recon_tables(spark, folder, source, target):
    builders.source(spark, source).write.mode("append").parquet(f"{folder}/edl_transactions.parquet")
    builders.target(spark, target).write.mode("append").parquet(f"{folder}/reporting_transactions.parquet")


@pytest.mark.parametrize("options", [{"run_id": "again"}, {}])
def test_backfill_replaces_earlier_dates_and_finishes_a_stopped_run(spark, scratch_dir, monkeypatch, options):
    dest, days = f"{scratch_dir}/backfill", [builders.d("2025-06-01"), builders.d("2025-06-02"), builders.d("2025-06-03")]
    _recon_tables(spark, scratch_dir, [{"transaction_id": f"S{n}", "incentive_amount": 5, "load_date": d} for n, d in enumerate(days)],
                  [{"transaction_id": "S0", "incentive_amount": 5, "report_date": days[0]}])

    def counts(**options):
        rows = recon_backfill_job(spark, scratch_dir, days[0], days[-1], dest=dest, **options).collect()
        assert len(rows) == len({r.run_date for r in rows})
        return [r.source_count for r in sorted(rows, key=lambda r: r.run_date)]

    assert counts() == [1, 1, 1]
    _recon_tables(spark, scratch_dir, [{"transaction_id": "S9", "incentive_amount": 5, "load_date": days[1]}] * 2, [])
    written, write = [], dated_results.write_new

    def stop_at_second(*args):
        write(*args)
        written.append(args[1])
        if len(written) == 2:
            raise RuntimeError("stopped between the rows of a date and its mark")

    monkeypatch.setattr(dated_results, "write_new", stop_at_second)
    with pytest.raises(RuntimeError):
        counts(dates_per_write=1, **options)
    assert [r.source_count for r in jobs.read_backfill(spark, dest).orderBy("run_date").collect()] == [1, 1, 1]
    monkeypatch.setattr(dated_results, "write_new", lambda *args: (written.append(args[1]), write(*args)))
    assert counts(dates_per_write=1, **options) == [1, 3, 1]
    assert len(written) == 4  # the first date of the stopped run isn't written again


def test_backfill_read_error_is_raised(spark, scratch_dir):
    builders.source(spark, []).write.parquet(f"{scratch_dir}/edl_transactions.parquet")
    builders.target(spark, []).write.parquet(f"{scratch_dir}/reporting_transactions.parquet")
    with open(f"{scratch_dir}/done", "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        recon_backfill_job(spark, scratch_dir, "2025-06-01", "2025-06-01", dest=scratch_dir)


def test_merge_writes_only_the_batch_and_compaction_keeps_the_rows(spark, scratch_dir):
    def rows(*versions):
        return builders.transactions(spark, [{"transaction_id": i, "incentive_amount": a, "loaded_at": builders.ts(t)} for i, a, t in versions])

    def state(df):
        return sorted((r.transaction_id, int(r.incentive_amount)) for r in df.collect())

    keys = ("transaction_id", "loaded_at")
    plans.merge_into(spark, scratch_dir, rows(("A", 1, "2025-01-01"), ("B", 1, "2025-01-01")), *keys)
    batch = rows(("A", 2, "2025-01-02"), ("B", 9, "2024-12-31"), ("C", 1, "2025-01-02"))
    want = [("A", 2), ("B", 1), ("C", 1)]
    assert state(plans.merge_into(spark, scratch_dir, batch, *keys)) == want
    assert state(plans.merge_into(spark, scratch_dir, batch, *keys)) == want
    assert state(plans.compact(spark, scratch_dir, schemas.TRANSACTIONS, *keys)) == want
    assert state(plans.merge_into(spark, scratch_dir, rows(("C", 5, "2025-01-03")), *keys)) == [("A", 2), ("B", 1), ("C", 5)]
