WITH cur AS (
  SELECT partner_id, partner_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC) AS rn FROM partners)
  WHERE rn = 1
), g AS (
  SELECT t.partner_id, c.partner_tier,
         date_diff('day', CAST(t.transaction_date AS DATE), CAST(t.settlement_date AS DATE)) AS gap
  FROM transactions t LEFT JOIN cur c ON t.partner_id = c.partner_id
  WHERE t.transaction_date >= TIMESTAMP '2025-03-30 12:00:00'
), a AS (
  SELECT partner_tier, count(DISTINCT partner_id) AS p, count(*) AS n, count(*) FILTER (WHERE gap > 5) AS b,
         sum(gap) AS s, count(gap) AS c, max(gap) AS m
  FROM g GROUP BY partner_tier
)
SELECT partner_tier, CAST(p AS BIGINT) AS partner_count, CAST(n AS BIGINT) AS total_transactions,
       CAST(b AS BIGINT) AS breach_count,
       CAST((20000 * (b) + (n)) // (2 * (n)) AS DOUBLE) / 100 AS breach_pct,
       CAST(CASE WHEN c > 0 THEN s // c END AS INTEGER) AS avg_gap_days,
       CAST(m AS INTEGER) AS max_gap_days
FROM a
ORDER BY breach_pct DESC, partner_tier ASC NULLS LAST
