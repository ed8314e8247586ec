"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from ledgerlens.operators import approx
from ledgerlens.operators.settlement import settlement_gap_by_partner
from ledgerlens.sources.tables import load

AS_OF = "2025-06-30 12:00:00"


def test_distinct_partners_within_five_percent(spark, data_dir):
    txn = load(spark, data_dir, "transactions")
    got = approx.approx_active_partners(txn, AS_OF)
    ts = F.col("transaction_date")
    exact = (txn.where(ts >= F.lit("2023-06-30 12:00:00").cast("timestamp_ntz"))
             .groupBy("program_code", F.year(ts).alias("txn_year"), F.month(ts).alias("txn_month"))
             .agg(F.count_distinct("partner_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    e = exact.withColumnRenamed("program_code", "e_program").withColumnRenamed("txn_year", "e_year") \
        .withColumnRenamed("txn_month", "e_month")
    cond = (got.program_code.eqNullSafe(e.e_program) & (got.txn_year == e.e_year) & (got.txn_month == e.e_month))
    rows = got.join(e, cond, "full_outer").collect()
    assert rows
    for r in rows:
        assert r.transaction_count == r.n
        assert abs(r.approx_active_partners - r.exact) <= 0.05 * r.exact


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_quantiles_within_one_percent_rank(spark, data_dir):
    cases = load(spark, data_dir, "cases")
    got = {r.priority: r for r in approx.approx_resolution_quantiles(cases).collect()}
    pdf = cases.where("priority IS NOT NULL AND resolution_hours IS NOT NULL").toPandas()
    for priority, group in pdf.groupby("priority"):
        values = sorted(group["resolution_hours"].tolist())
        r = got[priority]
        assert r.n == len(values)
        assert r.p50 in values and _rank_ok(values, r.p50, 0.5, len(values))
        assert r.p90 in values and _rank_ok(values, r.p90, 0.9, len(values))


def test_gap_quantiles_within_one_percent_rank(spark, data_dir):
    txn = load(spark, data_dir, "transactions")
    got = {r.program_code: r for r in approx.approx_settlement_gap_quantiles(txn, AS_OF).collect()}
    pdf = (txn.where(F.col("transaction_date") >= F.lit("2023-06-30 12:00:00").cast("timestamp_ntz"))
           .select("program_code", F.datediff(F.col("settlement_date").cast("date"),
                                               F.col("transaction_date").cast("date")).alias("gap"))
           .where("gap IS NOT NULL").toPandas())
    assert len(got) == pdf["program_code"].nunique(dropna=False)
    for code, group in pdf.groupby("program_code", dropna=False):
        values = sorted(group["gap"].tolist())
        r = got[None if code != code else code]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, q, len(values))


def test_heavy_partners(spark, data_dir):
    txn = load(spark, data_dir, "transactions")
    got = {r.partner_id: r.approx_share for r in approx.approx_heavy_partners(txn).collect()}
    total = txn.count()
    exact = {r.partner_id: 100.0 * r["count"] / total
             for r in txn.where("partner_id IS NOT NULL").groupBy("partner_id").count().collect()}
    assert "PT000000007" in got
    for pid, share in exact.items():
        if share >= 1.1:
            assert pid in got
        if share < 0.9:
            assert pid not in got
    for pid, share in got.items():
        assert abs(share - exact[pid]) <= 0.1


def test_hot_partner_is_one_group(spark, data_dir):
    txn = load(spark, data_dir, "transactions")
    rows = settlement_gap_by_partner(txn, AS_OF).where("partner_id = 'PT000000007'").collect()
    assert len(rows) == 1 and rows[0].total_transactions > 0
