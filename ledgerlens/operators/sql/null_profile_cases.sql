WITH p AS (SELECT 0 AS pos, 'case_id' AS column_name, count(*) FILTER (WHERE case_id IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 1 AS pos, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 2 AS pos, 'case_type' AS column_name, count(*) FILTER (WHERE case_type IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 3 AS pos, 'priority' AS column_name, count(*) FILTER (WHERE priority IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 4 AS pos, 'assigned_team' AS column_name, count(*) FILTER (WHERE assigned_team IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 5 AS pos, 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 6 AS pos, 'resolution_hours' AS column_name, count(*) FILTER (WHERE resolution_hours IS NULL) AS n, count(*) AS total FROM cases UNION ALL SELECT 7 AS pos, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS n, count(*) AS total FROM cases)
SELECT column_name, CAST(n AS BIGINT) AS null_count, round_even((CAST(n AS DOUBLE) * 100.0) / CAST(total AS DOUBLE) * 100.0, 0) / 100.0 AS null_pct,
       CAST(total AS BIGINT) AS total_records
FROM p WHERE n > 0 ORDER BY pos
