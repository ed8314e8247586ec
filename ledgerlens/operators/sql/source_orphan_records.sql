SELECT s.transaction_id, s.partner_id, s.program_code, s.incentive_amount, s.load_date
FROM edl_transactions s
WHERE s.load_date = DATE '2025-06-30'
  AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_id = s.partner_id)
