SELECT s.status AS source_status, t.status AS target_status, t.transaction_id IS NOT NULL AS matched,
       CAST(count(*) AS BIGINT) AS pair_count
FROM edl_transactions s LEFT JOIN reporting_transactions t ON s.transaction_id = t.transaction_id
WHERE s.load_date = DATE '2025-06-30'
GROUP BY ALL
