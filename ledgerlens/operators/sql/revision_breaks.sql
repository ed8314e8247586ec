WITH s AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id, loaded_at DESC),
t AS (SELECT DISTINCT ON (transaction_id) * FROM reporting_arrivals ORDER BY transaction_id, loaded_at DESC)
SELECT coalesce(s.transaction_id, t.transaction_id) AS transaction_id, s.incentive_amount AS source_amount, t.incentive_amount AS target_amount,
  s.status AS source_status, t.status AS target_status, s.loaded_at AS source_loaded_at, t.loaded_at AS target_loaded_at,
  CASE WHEN t.transaction_id IS NULL THEN 'NOT_IN_TARGET' WHEN s.transaction_id IS NULL THEN 'PHANTOM_IN_TARGET'
    WHEN s.incentive_amount <> t.incentive_amount THEN 'AMOUNT_MISMATCH' WHEN s.status <> t.status THEN 'STATUS_MISMATCH' END AS break_type
FROM s FULL JOIN t ON s.transaction_id = t.transaction_id
WHERE (s.transaction_date >= TIMESTAMP '2025-04-01' OR t.transaction_date >= TIMESTAMP '2025-04-01') AND break_type IS NOT NULL
