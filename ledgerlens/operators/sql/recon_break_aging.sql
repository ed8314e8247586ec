WITH src AS (
  SELECT transaction_id, load_date, count(*) AS n FROM edl_transactions
  WHERE load_date <= DATE '2025-06-30' GROUP BY 1, 2
),
first_copy AS (
  SELECT transaction_id, min(report_date) AS first_report FROM reporting_transactions
  WHERE report_date <= DATE '2025-06-30' GROUP BY 1
),
j AS (
  SELECT s.load_date, s.n, f.first_report, date_diff('day', s.load_date, f.first_report) AS lag
  FROM src s LEFT JOIN first_copy f ON s.transaction_id = f.transaction_id
),
d AS (
  SELECT load_date, sum(n) AS source_rows,
         coalesce(sum(CASE WHEN lag <= 0 THEN n END), 0) AS copied_same_day,
         coalesce(sum(CASE WHEN lag = 1 THEN n END), 0) AS copied_next_day,
         coalesce(sum(CASE WHEN lag >= 2 THEN n END), 0) AS copied_later,
         coalesce(sum(CASE WHEN first_report IS NULL THEN n END), 0) AS still_missing,
         max(lag) AS max_copy_lag_days
  FROM j GROUP BY 1
)
SELECT load_date, CAST(source_rows AS BIGINT) AS source_rows, CAST(copied_same_day AS BIGINT) AS copied_same_day,
       CAST(copied_next_day AS BIGINT) AS copied_next_day, CAST(copied_later AS BIGINT) AS copied_later,
       CAST(still_missing AS BIGINT) AS still_missing,
       CAST(round(CAST(still_missing AS DECIMAL(20, 0)) * 100 / CAST(source_rows AS DECIMAL(20, 0)), 2) AS DOUBLE) AS missing_pct,
       CAST(max_copy_lag_days AS INTEGER) AS max_copy_lag_days,
       CAST(date_diff('day', load_date, DATE '2025-06-30') AS INTEGER) AS age_days,
       CASE WHEN still_missing = 0 THEN 'CLEAR'
            WHEN date_diff('day', load_date, DATE '2025-06-30') <= 1 THEN 'AWAITING_COPY'
            ELSE 'LOST' END AS break_state
FROM d ORDER BY load_date DESC
