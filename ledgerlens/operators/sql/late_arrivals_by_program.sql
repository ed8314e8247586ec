WITH g AS (
  SELECT program_code, CAST(floor((epoch_us(loaded_at) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS lag
  FROM transactions WHERE transaction_date >= TIMESTAMP '2025-03-30 12:00:00'
), a AS (
  SELECT program_code, count(*) AS n, count(*) FILTER (WHERE lag > 1) AS late,
         count(*) FILTER (WHERE lag > 5) AS very_late, max(lag) AS m
  FROM g GROUP BY program_code
)
SELECT program_code, CAST(n AS BIGINT) AS total_transactions, CAST(late AS BIGINT) AS late_count,
       CAST(very_late AS BIGINT) AS very_late_count,
       CAST((20000 * late + n) // (2 * n) AS DOUBLE) / 100 AS late_pct,
       CAST(m AS BIGINT) AS max_arrival_lag_days
FROM a ORDER BY late_pct DESC
