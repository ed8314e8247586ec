SELECT transaction_id, CAST(count(DISTINCT loaded_at) AS BIGINT) AS versions,
       CAST(count(DISTINCT status) AS BIGINT) AS distinct_statuses,
       CAST(count(DISTINCT incentive_amount) AS BIGINT) AS distinct_amounts,
       CAST(count(DISTINCT partner_id) AS BIGINT) AS distinct_partners,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM transactions GROUP BY transaction_id HAVING count(DISTINCT loaded_at) > 1
