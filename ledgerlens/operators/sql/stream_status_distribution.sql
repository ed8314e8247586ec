SELECT status, CAST(count(*) AS BIGINT) AS record_count FROM transactions GROUP BY status
