SELECT transaction_id, partner_id, program_code, incentive_amount, status, transaction_date, settlement_date,
       CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
       monthname(transaction_date) AS txn_month_name, CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
       CAST(CAST(transaction_date AS DATE) - CAST(dayofweek(transaction_date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS INTEGER) AS days_to_settle
FROM transactions WHERE transaction_date >= TIMESTAMP '2023-06-30 12:00:00'
