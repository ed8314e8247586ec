WITH each_case AS (
  SELECT DISTINCT ON (case_id) assigned_team, created_date, status, resolution_hours,
    created_date + to_hours(resolution_hours) AS ended,
    coalesce(resolution_hours > CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END, false) AS breached
  FROM cases),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(created_date AS DATE)), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM cases),
touched AS (
  SELECT day, assigned_team, breached, CAST(created_date AS DATE) = day AS opened,
    CASE WHEN resolution_hours IS NOT NULL THEN ended > day WHEN status = 'Resolved' THEN CAST(created_date AS DATE) = day ELSE true END AS open_then
  FROM days JOIN each_case ON created_date < day + INTERVAL 1 DAY)
SELECT day, assigned_team, count(*) FILTER (open_then) AS cases_in_progress, count(*) FILTER (opened) AS cases_opened,
  count(*) FILTER (opened AND breached) AS opened_breached
FROM touched WHERE open_then OR opened GROUP BY day, assigned_team
