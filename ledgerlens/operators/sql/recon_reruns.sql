WITH cuts(run_no, cut) AS (VALUES (1, TIMESTAMP '2025-06-24'), (2, TIMESTAMP '2025-06-30 12:00:00')),
arrivals AS (
  SELECT 's' AS side, transaction_id, program_code, incentive_amount, transaction_date, loaded_at FROM transactions
  UNION ALL SELECT 't', transaction_id, program_code, incentive_amount, transaction_date, loaded_at FROM reporting_arrivals),
held AS (
  SELECT DISTINCT ON (run_no, side, transaction_id) run_no, a.*, CAST(transaction_date AS DATE) AS run_date
  FROM cuts JOIN arrivals a ON loaded_at < cut ORDER BY run_no, side, transaction_id, loaded_at DESC),
changed AS (
  SELECT DISTINCT run_date FROM (
    SELECT run_date FROM (SELECT side, transaction_id, loaded_at, run_date FROM held WHERE run_no = 1
      EXCEPT SELECT side, transaction_id, loaded_at, run_date FROM held WHERE run_no = 2)
    UNION ALL SELECT run_date FROM (SELECT side, transaction_id, loaded_at, run_date FROM held WHERE run_no = 2
      EXCEPT SELECT side, transaction_id, loaded_at, run_date FROM held WHERE run_no = 1))),
totals AS (
  SELECT run_no, side, run_date, program_code, count(*) AS n, CAST(sum(incentive_amount) AS DECIMAL(28,2)) AS total
  FROM held WHERE run_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-23' AND (run_no = 1 OR run_date IN (SELECT run_date FROM changed))
  GROUP BY ALL)
SELECT CAST(coalesce(s.run_no, t.run_no) AS INTEGER) AS run_no, coalesce(s.run_date, t.run_date) AS run_date,
  coalesce(s.program_code, t.program_code) AS program_code, s.n AS source_count, t.n AS target_count, s.n - t.n AS count_variance,
  s.total AS source_total, t.total AS target_total, CAST(s.total - t.total AS DECIMAL(28,2)) AS amount_variance,
  CASE WHEN s.n = t.n AND s.total = t.total THEN 'MATCHED' WHEN t.program_code IS NULL THEN 'MISSING_IN_TARGET'
    WHEN s.program_code IS NULL THEN 'MISSING_IN_SOURCE' ELSE 'VARIANCE' END AS reconciliation_status
FROM (FROM totals WHERE side = 's') s FULL JOIN (FROM totals WHERE side = 't') t
  ON s.run_no = t.run_no AND s.run_date = t.run_date AND s.program_code = t.program_code
