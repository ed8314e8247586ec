SELECT CAST(transaction_date AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(incentive_amount) AS DECIMAL(28,2)) AS total_incentive_amount
FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1
