WITH distinct_cases AS (
  SELECT DISTINCT case_id, priority, assigned_team, created_date, status FROM cases
),
backlog AS (
  SELECT priority, assigned_team, status,
         date_sub('hour', created_date, TIMESTAMP '2025-06-30 12:00:00') AS age_hours
  FROM distinct_cases
  WHERE status IN ('Open', 'Escalated') AND created_date <= TIMESTAMP '2025-06-30 12:00:00'
),
agg AS (
  SELECT priority, assigned_team, count(*) AS backlog_cases,
         count(*) FILTER (WHERE status = 'Escalated') AS escalated_cases,
         count(*) FILTER (WHERE age_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END)
           AS overdue_cases,
         max(age_hours) AS oldest_age_hours
  FROM backlog GROUP BY priority, assigned_team
)
SELECT priority, assigned_team, backlog_cases, escalated_cases, overdue_cases,
       CAST(round(CAST(overdue_cases AS DECIMAL(20, 0)) * 100 / CAST(backlog_cases AS DECIMAL(20, 0)), 2) AS DOUBLE)
         AS overdue_pct,
       oldest_age_hours
FROM agg ORDER BY overdue_cases DESC, priority ASC NULLS LAST, assigned_team ASC NULLS LAST
