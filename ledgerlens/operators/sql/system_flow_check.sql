WITH l AS (SELECT * FROM edl_load_log WHERE source_system IN ('CRM', 'HPOM')),
a AS (
  SELECT CAST(load_timestamp AS DATE) AS load_date,
         count(*) FILTER (WHERE source_system = 'CRM') AS upstream_loads,
         count(*) FILTER (WHERE source_system = 'HPOM') AS downstream_loads,
         sum(CASE WHEN status = 'SUCCESS' AND source_system = 'CRM' THEN record_count END) AS up,
         sum(CASE WHEN status = 'SUCCESS' AND source_system = 'HPOM' THEN record_count END) AS down,
         count(*) FILTER (WHERE status IS NULL OR status <> 'SUCCESS') AS unsuccessful_loads
  FROM l GROUP BY 1
)
SELECT load_date, CAST(upstream_loads AS BIGINT) AS upstream_loads, CAST(downstream_loads AS BIGINT) AS downstream_loads,
       CAST(up AS BIGINT) AS upstream_records, CAST(down AS BIGINT) AS downstream_records,
       CAST(up - down AS BIGINT) AS record_gap, CAST(unsuccessful_loads AS BIGINT) AS unsuccessful_loads,
       CASE WHEN up = down THEN 'MATCHED' WHEN up IS NULL AND down IS NULL THEN 'NO_SUCCESSFUL_LOAD' WHEN down IS NULL THEN 'MISSING_DOWNSTREAM'
            WHEN up IS NULL THEN 'MISSING_UPSTREAM' ELSE 'VARIANCE' END AS flow_status
FROM a ORDER BY load_date DESC
