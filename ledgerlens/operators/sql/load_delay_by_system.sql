WITH d AS (
  SELECT source_system, status, (epoch_us(date_trunc('minute', load_timestamp)) - epoch_us(date_trunc('minute', expected_load_time))) // 60000000 AS delay FROM edl_load_log
  WHERE load_timestamp >= TIMESTAMP '2025-06-23 12:00:00'
)
SELECT source_system, CAST(count(*) AS BIGINT) AS load_count,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_count,
       CAST(max(delay) AS BIGINT) AS max_delay_minutes
FROM d GROUP BY source_system
