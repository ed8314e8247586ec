SELECT t.transaction_id, t.partner_id, t.transaction_date, t.incentive_amount, t.loaded_at
FROM transactions t WHERE NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_id = t.partner_id)
