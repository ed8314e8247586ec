WITH c AS (SELECT status, count(*) AS n FROM transactions WHERE status IS NOT NULL GROUP BY status),
w AS (SELECT status, n, sum(n) OVER () AS total FROM c)
SELECT status, CAST(n AS BIGINT) AS record_count, round_even((CAST(n AS DOUBLE) * 100.0) / CAST(total AS DOUBLE) * 10.0, 0) / 10.0 AS pct
FROM w ORDER BY record_count DESC
