WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at) AS month FROM transactions WHERE loaded_at >= TIMESTAMP '2025-04-01'),
first_seen AS (SELECT transaction_id, min(loaded_at) AS seen FROM transactions GROUP BY transaction_id),
latest AS (
  SELECT month, t.transaction_id, (list(incentive_amount ORDER BY loaded_at DESC))[1] AS amount
  FROM months JOIN transactions t ON loaded_at < month + INTERVAL 1 MONTH GROUP BY month, t.transaction_id),
state AS (SELECT month, count(*) AS table_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS table_amount FROM latest GROUP BY month),
batch AS (
  SELECT date_trunc('month', t.loaded_at) AS month, count(*) AS batch_rows,
    count(DISTINCT t.transaction_id) FILTER (seen >= date_trunc('month', t.loaded_at)) AS inserted_ids,
    count(DISTINCT t.transaction_id) FILTER (seen < date_trunc('month', t.loaded_at)) AS replaced_ids
  FROM transactions t JOIN first_seen f ON f.transaction_id = t.transaction_id GROUP BY 1)
SELECT CAST(s.month AS DATE) AS batch_month, batch_rows, inserted_ids, replaced_ids, table_rows, table_amount
FROM state s JOIN batch b ON b.month = s.month
