WITH versions AS (
  SELECT DISTINCT ON (partner_id, updated_at) partner_id, updated_at, partner_tier, active_flag
  FROM partners WHERE partner_id IS NOT NULL AND updated_at IS NOT NULL),
history AS (
  SELECT partner_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY partner_id ORDER BY updated_at) AS valid_to,
    partner_tier, active_flag
  FROM versions),
payments AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id, loaded_at DESC)
SELECT h.partner_id, valid_from, valid_to, valid_to IS NULL AS is_current, partner_tier, active_flag,
  count(p.transaction_id) AS payment_count, CAST(sum(p.incentive_amount) AS DECIMAL(28,2)) AS total_incentive
FROM history h
LEFT JOIN payments p ON p.partner_id = h.partner_id AND p.transaction_date >= valid_from
  AND p.transaction_date < coalesce(valid_to, TIMESTAMP '9999-01-01')
GROUP BY ALL
