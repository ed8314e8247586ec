SELECT DISTINCT case_id, customer_id, priority, assigned_team, created_date, resolution_hours,
       CAST(CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END AS INTEGER) AS sla_threshold
FROM cases WHERE (resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)
