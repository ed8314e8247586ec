SELECT *, CAST(CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END AS INTEGER) AS sla_threshold,
       CASE WHEN resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END THEN 'SLA_BREACH' ELSE 'WITHIN_SLA' END AS sla_status
FROM cases
