WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE (resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)) AS b FROM cases)
SELECT CAST(n AS BIGINT) AS total_cases, CAST(b AS BIGINT) AS sla_breaches,
       CASE WHEN n > 0 THEN round_even((CAST(b AS DOUBLE) * 100.0) / CAST(n AS DOUBLE) * 10.0, 0) / 10.0 END AS breach_pct
FROM a
