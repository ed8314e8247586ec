SELECT load_id, source_system, load_timestamp, record_count, status AS load_status,
       CAST((epoch_us(date_trunc('minute', load_timestamp)) - epoch_us(date_trunc('minute', expected_load_time))) // 60000000 AS BIGINT) AS load_delay_minutes
FROM edl_load_log
WHERE load_timestamp >= TIMESTAMP '2025-06-23 12:00:00' AND source_system IN ('INCENTIVES', 'SETTLEMENTS')
ORDER BY load_timestamp DESC
