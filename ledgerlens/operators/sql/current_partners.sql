SELECT partner_id, partner_name, partner_tier, region, country, partner_type, active_flag,
       eligibility_start_date, eligibility_end_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC) AS rn FROM partners)
WHERE rn = 1
