WITH axis AS (SELECT * FROM (VALUES (0, 'P1'), (1, 'P2'), (2, 'P3')) v(pos, priority)),
r AS (
  SELECT priority, round_even((CAST(count(*) FILTER (WHERE (resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)) AS DOUBLE) * 100.0) / CAST(count(*) AS DOUBLE) * 10.0, 0) / 10.0 AS breach_pct
  FROM cases WHERE priority IN ('P1', 'P2', 'P3') GROUP BY priority
)
SELECT axis.priority, r.breach_pct FROM axis LEFT JOIN r ON axis.priority = r.priority ORDER BY axis.pos
