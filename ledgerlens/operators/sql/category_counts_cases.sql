SELECT case_type AS category, CAST(count(*) AS BIGINT) AS record_count
FROM cases WHERE case_type IS NOT NULL GROUP BY case_type ORDER BY record_count DESC
