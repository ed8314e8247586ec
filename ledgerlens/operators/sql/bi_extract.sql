SELECT e.transaction_id, e.transaction_date, e.txn_year, e.txn_month, e.txn_month_name, e.txn_quarter, e.week_start,
       e.partner_id, e.partner_name, e.partner_tier, e.region, e.country, e.partner_type,
       e.program_code, e.program_name, e.program_type, e.program_budget, e.incentive_amount, e.status,
       e.days_to_settle, CASE WHEN days_to_settle <= 3 THEN 'On-Time' WHEN days_to_settle <= 7 THEN 'Slight Delay' WHEN days_to_settle <= 14 THEN 'Delayed' ELSE 'Critical Delay' END AS settlement_tier,
       m.transaction_count AS monthly_txn_count, m.total_incentive AS monthly_total_incentive,
       m.active_partners AS monthly_active_partners, m.error_count AS monthly_error_count,
       CASE WHEN e.program_budget <> 0 THEN sign(CAST(round(m.total_incentive * 100) AS HUGEINT)) * sign(CAST(round(e.program_budget * 100) AS HUGEINT)) * CAST((20000 * abs(CAST(round(m.total_incentive * 100) AS HUGEINT)) + abs(CAST(round(e.program_budget * 100) AS HUGEINT))) // (2 * abs(CAST(round(e.program_budget * 100) AS HUGEINT))) AS DOUBLE) / 100 END AS budget_utilization_pct
FROM (
SELECT b.*, p.partner_name, p.partner_tier, p.region, p.country, p.partner_type,
       pr.program_name, pr.program_type, pr.budget_amount AS program_budget
FROM (
SELECT transaction_id, partner_id, program_code, incentive_amount, status, transaction_date, settlement_date,
       CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
       monthname(transaction_date) AS txn_month_name, CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
       CAST(CAST(transaction_date AS DATE) - CAST(dayofweek(transaction_date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS INTEGER) AS days_to_settle
FROM transactions WHERE transaction_date >= TIMESTAMP '2023-06-30 12:00:00'
) b
LEFT JOIN (SELECT partner_id, partner_name, partner_tier, region, country, partner_type
           FROM partners WHERE active_flag = 1) p ON b.partner_id = p.partner_id
LEFT JOIN programs pr ON b.program_code = pr.program_code
) e
LEFT JOIN (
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
) m ON e.program_code = m.program_code AND e.txn_year = m.txn_year AND e.txn_month = m.txn_month
ORDER BY transaction_date DESC
