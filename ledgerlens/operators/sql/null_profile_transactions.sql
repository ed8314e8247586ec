WITH p AS (SELECT 0 AS pos, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 1 AS pos, 'partner_id' AS column_name, count(*) FILTER (WHERE partner_id IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 2 AS pos, 'program_code' AS column_name, count(*) FILTER (WHERE program_code IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 3 AS pos, 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 4 AS pos, 'settlement_date' AS column_name, count(*) FILTER (WHERE settlement_date IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 5 AS pos, 'incentive_amount' AS column_name, count(*) FILTER (WHERE incentive_amount IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 6 AS pos, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS n, count(*) AS total FROM transactions UNION ALL SELECT 7 AS pos, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS n, count(*) AS total FROM transactions)
SELECT column_name, CAST(n AS BIGINT) AS null_count, round_even((CAST(n AS DOUBLE) * 100.0) / CAST(total AS DOUBLE) * 100.0, 0) / 100.0 AS null_pct,
       CAST(total AS BIGINT) AS total_records
FROM p WHERE n > 0 ORDER BY pos
