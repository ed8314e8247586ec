WITH d AS (
  SELECT CAST(transaction_date AS DATE) AS load_date, count(*) AS n, sum(incentive_amount) AS amt
  FROM transactions WHERE transaction_date >= TIMESTAMP '2025-06-16 12:00:00' GROUP BY 1
)
SELECT load_date, CAST(n AS BIGINT) AS record_count, CAST(amt AS DECIMAL(28,2)) AS total_incentive_amount,
       CAST(lag(n) OVER (ORDER BY load_date) AS BIGINT) AS prev_day_count,
       CAST(n - lag(n) OVER (ORDER BY load_date) AS BIGINT) AS day_over_day_change
FROM d ORDER BY load_date DESC
