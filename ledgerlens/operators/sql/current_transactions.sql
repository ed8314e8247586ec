SELECT transaction_id, partner_id, program_code, transaction_date, settlement_date, incentive_amount, status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM transactions)
WHERE rn = 1
