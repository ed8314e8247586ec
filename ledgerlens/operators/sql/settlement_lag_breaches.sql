SELECT transaction_id, partner_id, program_code, transaction_date, settlement_date,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS INTEGER) AS days_gap, incentive_amount, status
FROM transactions
WHERE status = 'PENDING'
  AND transaction_date >= TIMESTAMP '2025-03-30 12:00:00'
  AND date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) > 5
ORDER BY days_gap DESC
