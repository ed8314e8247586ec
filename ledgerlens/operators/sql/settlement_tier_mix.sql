WITH c AS (
  SELECT program_code, CASE WHEN days_to_settle <= 3 THEN 'On-Time' WHEN days_to_settle <= 7 THEN 'Slight Delay' WHEN days_to_settle <= 14 THEN 'Delayed' ELSE 'Critical Delay' END AS settlement_tier, count(*) AS n FROM (
SELECT transaction_id, partner_id, program_code, incentive_amount, status, transaction_date, settlement_date,
       CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
       monthname(transaction_date) AS txn_month_name, CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
       CAST(CAST(transaction_date AS DATE) - CAST(dayofweek(transaction_date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS INTEGER) AS days_to_settle
FROM transactions WHERE transaction_date >= TIMESTAMP '2023-06-30 12:00:00'
) b GROUP BY 1, 2
), w AS (SELECT *, sum(n) OVER (PARTITION BY program_code) AS total FROM c)
SELECT program_code, settlement_tier, CAST(n AS BIGINT) AS record_count, CAST((20000 * (n) + (total)) // (2 * (total)) AS DOUBLE) / 100 AS pct_of_program
FROM w
