SELECT t.transaction_id, t.partner_id, t.transaction_date, t.incentive_amount
FROM transactions t
WHERE t.transaction_date >= TIMESTAMP '2025-06-29 12:00:00'
  AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_id = t.partner_id)
