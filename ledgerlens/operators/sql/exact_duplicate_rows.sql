SELECT transaction_id, partner_id, program_code, transaction_date, settlement_date, incentive_amount,
       status, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM transactions GROUP BY ALL HAVING count(*) > 1
