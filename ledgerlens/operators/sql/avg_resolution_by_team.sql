SELECT assigned_team, round_even((avg(resolution_hours)) * 10.0, 0) / 10.0 AS avg_res_hours
FROM cases WHERE assigned_team IS NOT NULL GROUP BY assigned_team ORDER BY assigned_team
