WITH g AS (SELECT CAST(floor((epoch_us(settlement_date) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS gap FROM transactions),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE gap > 5) AS b, avg(gap) AS m,
             avg(CASE WHEN gap > 5 THEN gap END) AS mb FROM g)
SELECT CAST(n AS BIGINT) AS total_records, CAST(b AS BIGINT) AS gap_breaches,
       CASE WHEN n > 0 THEN round_even((CAST(b AS DOUBLE) * 100.0) / CAST(n AS DOUBLE) * 10.0, 0) / 10.0 END AS breach_pct,
       round_even((m) * 10.0, 0) / 10.0 AS avg_gap_all, round_even((mb) * 10.0, 0) / 10.0 AS avg_gap_breaches
FROM a
