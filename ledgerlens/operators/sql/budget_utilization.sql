SELECT m.program_code, m.txn_year, m.txn_month, m.total_incentive, pr.budget_amount AS program_budget,
       CASE WHEN pr.budget_amount <> 0 THEN sign(CAST(round(m.total_incentive * 100) AS HUGEINT)) * sign(CAST(round(pr.budget_amount * 100) AS HUGEINT)) * CAST((20000 * abs(CAST(round(m.total_incentive * 100) AS HUGEINT)) + abs(CAST(round(pr.budget_amount * 100) AS HUGEINT))) // (2 * abs(CAST(round(pr.budget_amount * 100) AS HUGEINT))) AS DOUBLE) / 100 END AS budget_utilization_pct
FROM (
SELECT program_code, txn_year, txn_month, txn_month_name, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(incentive_amount) AS DECIMAL(28,2)) AS total_incentive,
       avg(CAST(incentive_amount AS DOUBLE)) AS avg_incentive,
       CAST(count(DISTINCT partner_id) AS BIGINT) AS active_partners,
       CAST(sum(CASE WHEN status = 'SETTLED' THEN incentive_amount ELSE 0 END) AS DECIMAL(28,2)) AS settled_amount,
       CAST(sum(CASE WHEN status = 'PENDING' THEN incentive_amount ELSE 0 END) AS DECIMAL(28,2)) AS pending_amount,
       CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS error_count
FROM (
SELECT transaction_id, partner_id, program_code, incentive_amount, status, transaction_date, settlement_date,
       CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
       monthname(transaction_date) AS txn_month_name, CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
       CAST(CAST(transaction_date AS DATE) - CAST(dayofweek(transaction_date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS INTEGER) AS days_to_settle
FROM transactions WHERE transaction_date >= TIMESTAMP '2023-06-30 12:00:00'
) b GROUP BY program_code, txn_year, txn_month, txn_month_name
) m LEFT JOIN programs pr ON m.program_code = pr.program_code
