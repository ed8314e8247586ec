WITH scored AS (
  SELECT load_id, source_system, CAST(hour(expected_load_time) AS INTEGER) AS scheduled_hour, expected_load_time,
         load_timestamp, status, record_count,
         count(CASE WHEN status = 'SUCCESS' THEN record_count END) OVER w AS baseline_loads,
         median(CASE WHEN status = 'SUCCESS' THEN record_count END) OVER w AS baseline_records
  FROM edl_load_log
  WINDOW w AS (PARTITION BY source_system, hour(expected_load_time) ORDER BY expected_load_time, load_id
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT load_id, source_system, scheduled_hour, expected_load_time, load_timestamp, status, record_count,
       CAST(baseline_loads AS BIGINT) AS baseline_loads, CAST(baseline_records AS DOUBLE) AS baseline_records,
       CASE WHEN baseline_records = 0 THEN NULL ELSE record_count / baseline_records END AS baseline_ratio,
       CASE WHEN baseline_loads < 3 THEN 'NO_BASELINE'
            WHEN record_count IS NULL THEN 'NO_COUNT'
            WHEN record_count < 0.5 * baseline_records THEN 'DROP'
            WHEN record_count > 2.0 * baseline_records THEN 'SPIKE'
            ELSE 'NORMAL' END AS drift_flag
FROM scored ORDER BY expected_load_time DESC, load_id DESC
