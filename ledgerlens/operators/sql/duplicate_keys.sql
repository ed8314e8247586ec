SELECT transaction_id, partner_id, transaction_date, CAST(count(*) AS BIGINT) AS duplicate_count
FROM transactions GROUP BY transaction_id, partner_id, transaction_date
HAVING count(*) > 1 ORDER BY duplicate_count DESC
