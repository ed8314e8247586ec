"""Streaming queries: after a stop and restart, results equal the batch answer over all rows."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import current_state, reconcile, sla
from ledgerlens.sources.tables import load
from ledgerlens.streaming import jobs as streams


def _land(table_path: str, folder: str, pieces: int, take: slice, stem: str):
    """Write the table's rows, in stored order, as ``pieces`` files; land the ``take`` ones."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces)[take]:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{stem}-{i:03d}.parquet"))
        time.sleep(0.01)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(scratch_dir):
    return os.path.join(scratch_dir, "landing")


def test_daily_volume_resumes_after_stop(spark, data_dir, landing, scratch_dir):
    src = f"{data_dir}/transactions.parquet"
    work = os.path.join(scratch_dir, "work")
    _land(src, landing, 4, slice(0, 2), "transactions")
    streams.stream_daily_volume(spark, landing, work, file_glob="transactions-*.parquet", max_files_per_trigger=1)
    _land(src, landing, 4, slice(2, 4), "transactions")
    got = streams.stream_daily_volume(spark, landing, work, file_glob="transactions-*.parquet", max_files_per_trigger=1)
    want = (load(spark, data_dir, "transactions").where(F.col("transaction_date").isNotNull())
            .groupBy(F.col("transaction_date").cast("date").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.sum("incentive_amount").cast("decimal(28,2)").alias("total_incentive_amount")))
    _same(got, want)


def test_current_state_resumes_after_stop(spark, data_dir, landing, scratch_dir):
    src = f"{data_dir}/transactions.parquet"
    work = os.path.join(scratch_dir, "work")
    _land(src, landing, 3, slice(0, 1), "transactions")
    streams.stream_transactions_ingest(spark, landing, work, file_glob="transactions-*.parquet")
    _land(src, landing, 3, slice(1, 3), "transactions")
    got = streams.stream_transactions_ingest(spark, landing, work, file_glob="transactions-*.parquet",
                                             max_files_per_trigger=1)
    _same(got, current_state.current_transactions(load(spark, data_dir, "transactions")))


def test_sla_alerts_never_repeat_a_case(spark, data_dir, landing, scratch_dir):
    src = f"{data_dir}/cases.parquet"
    work = os.path.join(scratch_dir, "work")
    _land(src, landing, 2, slice(0, 1), "cases")
    streams.stream_sla_breach_alerts(spark, landing, work, file_glob="cases-*.parquet")
    _land(src, landing, 2, slice(1, 2), "cases")
    # Repeated rows of already-alerted cases land again, as a third file.
    pq.write_table(pq.read_table(src), os.path.join(landing, "cases-999.parquet"))
    got = streams.stream_sla_breach_alerts(spark, landing, work, file_glob="cases-*.parquet")
    assert got.count() == got.select("case_id").distinct().count()
    breaching = sla.sla_classify(load(spark, data_dir, "cases")).where("sla_status = 'SLA_BREACH'")
    assert got.count() == breaching.select("case_id").distinct().count() > 0


def test_orphan_alerts_resume_after_stop(spark, data_dir, landing, scratch_dir):
    src = f"{data_dir}/transactions.parquet"
    work = os.path.join(scratch_dir, "work")
    os.makedirs(landing, exist_ok=True)
    # The partner table sits beside the landing files; the stream only picks up transactions-*.
    pq.write_table(pq.read_table(f"{data_dir}/partners.parquet"), os.path.join(landing, "partners.parquet"))
    _land(src, landing, 2, slice(0, 1), "transactions")
    first = streams.stream_orphan_alerts(spark, landing, work, file_glob="transactions-*.parquet").count()
    _land(src, landing, 2, slice(1, 2), "transactions")
    got = streams.stream_orphan_alerts(spark, landing, work, file_glob="transactions-*.parquet")
    partners = load(spark, data_dir, "partners").select("partner_id").distinct()
    want = load(spark, data_dir, "transactions").join(partners, "partner_id", "left_anti")
    assert 0 < first < got.count() == want.count()


def test_recon_stream_equals_per_date_batch(spark, data_dir, landing, scratch_dir):
    work = os.path.join(scratch_dir, "work")
    _land(f"{data_dir}/edl_transactions.parquet", landing, 2, slice(0, 1), "source")
    _land(f"{data_dir}/reporting_transactions.parquet", landing, 2, slice(0, 2), "target")
    streams.stream_recon_summary(spark, landing, work, source_glob="source-*.parquet", target_glob="target-*.parquet")
    _land(f"{data_dir}/edl_transactions.parquet", landing, 2, slice(1, 2), "source")
    got = streams.stream_recon_summary(spark, landing, work, source_glob="source-*.parquet",
                                       target_glob="target-*.parquet")
    want = reconcile.reconcile_by_date(load(spark, data_dir, "edl_transactions"),
                                       load(spark, data_dir, "reporting_transactions"))
    _same(got, want.select(*got.columns))


def test_table_kept_as_a_folder_of_part_files(spark, data_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "lake")
    load(spark, data_dir, "edl_load_log").repartition(3).write.parquet(os.path.join(folder, "edl_load_log.parquet"))
    got = streams.stream_load_delay_alerts(spark, folder, os.path.join(scratch_dir, "work"))
    want = streams.load_delay_alerts_stream(load(spark, data_dir, "edl_load_log"))
    _same(got, want)


def test_empty_landing_area_gives_an_empty_result(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty")
    os.makedirs(folder)
    got = streams.stream_daily_volume(spark, folder, os.path.join(scratch_dir, "work"), file_glob="*.parquet")
    assert got.count() == 0 and got.columns == ["load_date", "record_count", "total_incentive_amount"]
