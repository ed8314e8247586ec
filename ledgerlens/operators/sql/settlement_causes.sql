WITH p AS (
  SELECT DISTINCT ON (transaction_id) *, min(loaded_at) OVER (PARTITION BY transaction_id) AS arrived
  FROM transactions ORDER BY transaction_id, loaded_at DESC),
q AS (SELECT DISTINCT ON (partner_id) * FROM partners ORDER BY partner_id, updated_at DESC)
SELECT transaction_id, p.partner_id, program_code, incentive_amount,
  CAST(CAST(settlement_date AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS days_gap,
  CAST(CAST(arrived AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS arrival_days,
  CASE WHEN q.partner_id IS NULL THEN 'UNKNOWN_PARTNER' WHEN transaction_date < eligibility_start_date THEN 'BEFORE_ELIGIBILITY'
    WHEN transaction_date > eligibility_end_date THEN 'AFTER_ELIGIBILITY' WHEN arrival_days > 5 THEN 'LATE_SOURCE' ELSE 'PROCESSING' END AS cause
FROM p LEFT JOIN q ON q.partner_id = p.partner_id
WHERE status = 'PENDING' AND transaction_date >= TIMESTAMP '2025-03-30 12:00:00' AND days_gap > 5
