WITH pending AS (
  SELECT partner_id, count(*) AS n FROM transactions
  WHERE status = 'PENDING' AND transaction_date >= TIMESTAMP '2025-03-30 12:00:00' AND partner_id IS NOT NULL
  GROUP BY partner_id
)
SELECT p.partner_id, p.partner_name, p.eligibility_start_date, p.eligibility_end_date, p.updated_at,
       CAST(COALESCE(pending.n, 0) AS BIGINT) AS pending_payments
FROM partners p LEFT JOIN pending ON p.partner_id = pending.partner_id
WHERE p.eligibility_end_date < p.eligibility_start_date
