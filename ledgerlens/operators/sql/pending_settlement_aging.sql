WITH known AS (
  SELECT * FROM transactions WHERE loaded_at <= TIMESTAMP '2025-06-30 12:00:00'
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM known)
  WHERE rn = 1
),
waiting AS (
  SELECT program_code, incentive_amount,
         date_diff('day', CAST(transaction_date AS DATE), DATE '2025-06-30') AS age
  FROM cur WHERE status = 'PENDING' AND transaction_date <= TIMESTAMP '2025-06-30 12:00:00'
)
SELECT program_code, count(*) AS pending_payments, CAST(sum(incentive_amount) AS DECIMAL(28, 2)) AS pending_amount,
       count(*) FILTER (WHERE age <= 7) AS age_0_7_days,
       count(*) FILTER (WHERE age > 7 AND age <= 30) AS age_8_30_days,
       count(*) FILTER (WHERE age > 30 AND age <= 90) AS age_31_90_days,
       count(*) FILTER (WHERE age > 90) AS age_over_90_days,
       CAST(max(age) AS INTEGER) AS oldest_pending_days
FROM waiting GROUP BY program_code
ORDER BY pending_amount DESC NULLS LAST, program_code ASC NULLS LAST
