"""Figures that must not depend on rounding twice, on the session's time zone, or on one partner's rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import dates
from ledgerlens.operators import extract, settlement
from tests import builders


@pytest.mark.parametrize("total, budget, percent", [
    ("1234499.99", "10000000.00", 12.34), ("1.00", "800.00", 0.13), ("-1.00", "800.00", -0.13),
    ("0.00", "5.00", 0.0), ("5.00", "0.00", None), ("9999999999999999.99", "0.01", 99999999999999999900.0)])
def test_budget_share_is_rounded_once(spark, total, budget, percent):
    row = spark.range(1).select(extract._utilization(
        F.lit(total).cast("decimal(28,2)"), F.lit(budget).cast("decimal(18,2)")).alias("p")).first()
    assert row.p == percent


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_time_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York skips 02:00 to 03:00 on 2025-03-09.
        times = [("2025-03-09 02:30:00", "2025-03-10 02:29:59.999999"), ("2025-03-08 03:10:00", "2025-03-09 03:10:00"),
                 ("2025-03-09 02:59:59", "2025-03-09 03:00:00"), ("2025-03-10 01:00:00", "2025-03-09 02:30:00")]
        df = spark.createDataFrame(times, "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        got = [tuple(r) for r in df.select(dates.elapsed_whole_days(F.col("a"), F.col("b")),
                                           dates.elapsed_whole_hours(F.col("a"), F.col("b")),
                                           dates.minute_boundaries_crossed(F.col("a"), F.col("b"))).collect()]
        assert got == [(0, 23, 1439), (1, 24, 1440), (0, 0, 1), (-1, -23, -1350)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_eligibility_counts_of_partners_with_several_versions(spark):
    start, end = builders.d("2025-06-10"), builders.d("2025-06-20")
    when = ["2025-06-09 23:59:59", "2025-06-10 00:00:00", "2025-06-20 00:00:00", "2025-06-20 00:00:01", "2025-06-20 09:00:00"]
    txn = builders.transactions(spark, [{"status": "PENDING", "transaction_date": builders.ts(t)} for t in when])
    dims = builders.partners(spark, [{"partner_id": "P1", "eligibility_start_date": start, "eligibility_end_date": end},
                                     {"partner_id": "P1", "eligibility_start_date": start}])
    df = settlement.eligibility_by_partner(txn, dims, "2025-06-30 12:00:00")
    assert [tuple(r) for r in df.collect()] == [("P1", 2, 2, 6)]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate")


def test_tier_months_of_partners_with_several_payments(spark):
    txn = builders.transactions(spark, [{"transaction_date": builders.ts("2025-06-01 10:00:00"), "incentive_amount": a} for a in (1, 2, None)]
                                + [{"partner_id": "P9", "transaction_date": builders.ts("2025-06-02 10:00:00"), "incentive_amount": 4}])
    rows = extract.partner_tier_monthly(txn, builders.partners(spark, [{"partner_id": "P1"}]), "2025-06-30 12:00:00").collect()
    assert sorted((r.partner_tier or "", r.transaction_count, int(r.total_incentive), r.partner_count) for r in rows) == \
        [("", 1, 4, 1), ("Gold", 3, 3, 1)]
