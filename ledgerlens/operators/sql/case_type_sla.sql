SELECT case_type, priority, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE (resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)) AS BIGINT) AS breaches,
       round_even((CAST(count(*) FILTER (WHERE (resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)) AS DOUBLE) * 100.0) / CAST(count(*) AS DOUBLE) * 10.0, 0) / 10.0 AS breach_pct, round_even((avg(resolution_hours)) * 10.0, 0) / 10.0 AS avg_res_hours
FROM cases WHERE case_type IS NOT NULL AND priority IS NOT NULL GROUP BY case_type, priority
