WITH daily AS (
  SELECT program_code, CAST(transaction_date AS DATE) AS d, sum(incentive_amount) AS spend
  FROM transactions WHERE status IN ('SETTLED', 'PENDING') AND program_code IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2
), monthly AS (
  SELECT x.program_code, CAST(year(x.d) AS INTEGER) AS txn_year, CAST(month(x.d) AS INTEGER) AS txn_month,
         CAST(sum(x.spend) AS DECIMAL(28,2)) AS monthly_spend,
         CAST(coalesce(sum(CASE WHEN x.d < p.start_date OR x.d > p.end_date THEN x.spend END), 0) AS DECIMAL(28,2))
           AS out_of_period_spend,
         max(p.budget_amount) AS budget_amount
  FROM daily x LEFT JOIN programs p ON x.program_code = p.program_code
  GROUP BY 1, 2, 3
), cum AS (
  SELECT *, CAST(sum(monthly_spend) OVER (PARTITION BY program_code ORDER BY txn_year, txn_month
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_spend
  FROM monthly
)
SELECT program_code, txn_year, txn_month, monthly_spend, out_of_period_spend, cumulative_spend, budget_amount,
       CAST(round(CAST(cumulative_spend AS DECIMAL(30,2)) * 100 / CASE WHEN budget_amount <> 0 THEN budget_amount END, 2) AS DOUBLE)
         AS cumulative_utilization_pct,
       coalesce(cumulative_spend > budget_amount, false) AS budget_exceeded
FROM cum ORDER BY program_code, txn_year, txn_month
