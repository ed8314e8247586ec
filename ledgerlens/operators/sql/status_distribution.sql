WITH c AS (
  SELECT status, count(*) AS n FROM transactions
  WHERE transaction_date >= TIMESTAMP '2025-06-30 00:00:00' GROUP BY status
), w AS (SELECT status, n, sum(n) OVER () AS total FROM c)
SELECT status, CAST(n AS BIGINT) AS record_count, CAST((20000 * (n) + (total)) // (2 * (total)) AS DOUBLE) / 100 AS pct_of_total
FROM w ORDER BY record_count DESC
