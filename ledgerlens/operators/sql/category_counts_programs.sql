SELECT program_code AS category, CAST(count(*) AS BIGINT) AS record_count
FROM transactions WHERE program_code IS NOT NULL GROUP BY program_code ORDER BY record_count DESC
