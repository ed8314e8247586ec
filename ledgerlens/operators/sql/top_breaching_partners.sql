WITH b AS (
  SELECT partner_id, date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS gap FROM transactions
  WHERE status = 'PENDING' AND transaction_date >= TIMESTAMP '2025-03-30 12:00:00'
    AND partner_id IS NOT NULL
), a AS (
  SELECT partner_id, count(*) AS breach_count, max(gap) AS m FROM b WHERE gap > 5 GROUP BY partner_id
)
SELECT CAST(row_number() OVER (ORDER BY breach_count DESC, partner_id) AS INTEGER) AS rank,
       partner_id, CAST(breach_count AS BIGINT) AS breach_count, CAST(m AS INTEGER) AS max_days_gap
FROM a ORDER BY rank LIMIT 20
