WITH s AS (
  SELECT program_code, avg(CAST(incentive_amount AS DOUBLE)) AS avg_amount,
         stddev_samp(CAST(incentive_amount AS DOUBLE)) AS std_amount
  FROM transactions
  WHERE transaction_date >= TIMESTAMP '2025-03-30 12:00:00' AND program_code IS NOT NULL
  GROUP BY program_code
), z AS (
  SELECT t.transaction_id, t.partner_id, t.program_code, t.incentive_amount, s.avg_amount, s.std_amount,
         (CAST(t.incentive_amount AS DOUBLE) - s.avg_amount) / s.std_amount AS z
  FROM transactions t JOIN s ON t.program_code = s.program_code
  WHERE t.transaction_date >= TIMESTAMP '2025-06-29 12:00:00' AND t.incentive_amount IS NOT NULL
    AND s.std_amount <> 0
)
SELECT transaction_id, partner_id, program_code, incentive_amount, avg_amount, std_amount,
       round(z, 2) AS z_score
FROM z WHERE abs(z) > 3 ORDER BY abs(z) DESC
