WITH g AS (
  SELECT partner_id, date_diff('day', CAST(transaction_date AS DATE), CAST(settlement_date AS DATE)) AS gap FROM transactions
  WHERE transaction_date >= TIMESTAMP '2025-03-30 12:00:00'
), a AS (
  SELECT partner_id, count(*) AS n, count(*) FILTER (WHERE gap > 5) AS b,
         sum(gap) AS s, count(gap) AS c, max(gap) AS m
  FROM g GROUP BY partner_id
)
SELECT partner_id, CAST(n AS BIGINT) AS total_transactions, CAST(b AS BIGINT) AS breach_count,
       CAST((20000 * (b) + (n)) // (2 * (n)) AS DOUBLE) / 100 AS breach_pct,
       CAST(CASE WHEN c > 0 THEN s // c END AS INTEGER) AS avg_gap_days,
       CAST(m AS INTEGER) AS max_gap_days
FROM a
