WITH known AS (SELECT * FROM partners WHERE partner_id IS NOT NULL),
cur AS (
  SELECT partner_id, updated_at AS c_updated_at, partner_tier AS c_tier, eligibility_start_date AS c_start,
         eligibility_end_date AS c_end, partner_name AS c_name
  FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC NULLS LAST,
               partner_tier DESC NULLS LAST, eligibility_start_date DESC NULLS LAST,
               eligibility_end_date DESC NULLS LAST, partner_name DESC NULLS LAST) AS rn FROM known)
  WHERE rn = 1
),
versions AS (
  SELECT DISTINCT partner_id, updated_at, partner_tier, eligibility_start_date, eligibility_end_date FROM known
),
conflicts AS (
  SELECT v.*, c.c_tier, c.c_start, c.c_end, c.c_name,
         CASE WHEN v.partner_tier IS DISTINCT FROM c.c_tier
                   AND (v.eligibility_start_date IS DISTINCT FROM c.c_start OR v.eligibility_end_date IS DISTINCT FROM c.c_end)
              THEN 'TIER_AND_RANGE'
              WHEN v.partner_tier IS DISTINCT FROM c.c_tier THEN 'TIER' ELSE 'RANGE' END AS change_type
  FROM versions v JOIN cur c USING (partner_id)
  WHERE v.partner_tier IS DISTINCT FROM c.c_tier OR v.eligibility_start_date IS DISTINCT FROM c.c_start
        OR v.eligibility_end_date IS DISTINCT FROM c.c_end
),
pay AS (
  SELECT partner_id, transaction_date, incentive_amount FROM transactions
  WHERE transaction_date >= TIMESTAMP '2025-03-30 12:00:00' AND status = 'PENDING' AND partner_id IS NOT NULL
),
labelled AS (
  SELECT c.*, p.transaction_date IS NOT NULL AS has_payment, p.incentive_amount,
         CASE WHEN p.transaction_date < CAST(c.eligibility_start_date AS TIMESTAMP) THEN 'BEFORE_ELIGIBILITY'
              WHEN p.transaction_date > CAST(c.eligibility_end_date AS TIMESTAMP) THEN 'AFTER_ELIGIBILITY'
              ELSE 'IN_SCOPE' END AS version_label,
         CASE WHEN p.transaction_date < CAST(c.c_start AS TIMESTAMP) THEN 'BEFORE_ELIGIBILITY'
              WHEN p.transaction_date > CAST(c.c_end AS TIMESTAMP) THEN 'AFTER_ELIGIBILITY'
              ELSE 'IN_SCOPE' END AS current_label
  FROM conflicts c LEFT JOIN pay p USING (partner_id)
)
SELECT partner_id, c_name AS partner_name, updated_at AS version_updated_at, partner_tier AS version_tier,
       c_tier AS current_partner_tier, eligibility_start_date AS version_start_date,
       eligibility_end_date AS version_end_date, c_start AS current_start_date, c_end AS current_end_date,
       change_type,
       CAST(count(*) FILTER (WHERE has_payment) AS BIGINT) AS recent_payments,
       CAST(count(*) FILTER (WHERE has_payment AND version_label <> current_label) AS BIGINT) AS relabelled_payments,
       CAST(coalesce(sum(incentive_amount) FILTER (WHERE has_payment AND version_label <> current_label), 0) AS DECIMAL(28, 2)) AS relabelled_amount
FROM labelled
GROUP BY partner_id, c_name, updated_at, partner_tier, c_tier, eligibility_start_date, eligibility_end_date,
         c_start, c_end, change_type
ORDER BY relabelled_payments DESC, partner_id, version_updated_at
