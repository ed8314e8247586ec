WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id, loaded_at DESC),
usual AS (
  SELECT program_code, avg(CAST(incentive_amount AS DOUBLE)) AS mean, stddev_samp(CAST(incentive_amount AS DOUBLE)) AS deviation
  FROM p WHERE transaction_date >= TIMESTAMP '2025-03-30 12:00:00' GROUP BY program_code)
SELECT transaction_id, 'MISSING_FIELD' AS failed_rule, loaded_at FROM p
WHERE partner_id IS NULL OR transaction_date IS NULL OR incentive_amount IS NULL OR program_code IS NULL OR status IS NULL
UNION ALL SELECT transaction_id, 'ORPHAN_PARTNER', loaded_at FROM p
WHERE NOT EXISTS (SELECT 1 FROM partners q WHERE q.partner_id = p.partner_id)
UNION ALL SELECT transaction_id, 'UNEXPECTED_STATUS', loaded_at FROM p WHERE status NOT IN ('SETTLED', 'PENDING', 'ERROR', 'CANCELLED')
UNION ALL SELECT transaction_id, 'AMOUNT_OUTLIER', loaded_at FROM p JOIN usual u ON u.program_code = p.program_code
WHERE deviation > 0 AND abs(incentive_amount - mean) > 3 * deviation
