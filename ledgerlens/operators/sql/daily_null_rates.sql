SELECT CAST(transaction_date AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE partner_id IS NULL) AS BIGINT) AS null_partner_id,
       CAST(count(*) FILTER (WHERE incentive_amount IS NULL) AS BIGINT) AS null_amount,
       CAST(count(*) FILTER (WHERE program_code IS NULL) AS BIGINT) AS null_program_code,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_status
FROM transactions WHERE transaction_date >= TIMESTAMP '2025-06-16 12:00:00' GROUP BY 1
