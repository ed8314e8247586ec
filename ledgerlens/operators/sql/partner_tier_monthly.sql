SELECT partner_tier, region, txn_year, txn_month, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(incentive_amount) AS DECIMAL(28,2)) AS total_incentive,
       CAST(count(DISTINCT partner_id) AS BIGINT) AS partner_count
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
) e GROUP BY partner_tier, region, txn_year, txn_month
