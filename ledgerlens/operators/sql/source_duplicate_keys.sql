SELECT transaction_id, CAST(count(*) AS BIGINT) AS duplicate_count,
       CAST(count(DISTINCT incentive_amount) AS BIGINT) AS distinct_amounts,
       CAST(count(DISTINCT load_date) AS BIGINT) AS distinct_load_dates
FROM edl_transactions GROUP BY transaction_id HAVING count(*) > 1
