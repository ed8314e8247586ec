WITH latest AS (
  SELECT DISTINCT ON (transaction_id) * FROM (
    SELECT 1 AS rank, * FROM manual_payments UNION ALL SELECT 2, * FROM transactions)
  ORDER BY transaction_id, loaded_at DESC, rank),
payments AS (
  SELECT transaction_id, upper(trim(partner_id, ' ')) AS partner_id, program_code, incentive_amount, CAST(transaction_date AS DATE) AS transaction_day, status
  FROM latest),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY partner_id, program_code, incentive_amount, transaction_day) AS payment_count FROM payments
  WHERE partner_id IS NOT NULL AND program_code IS NOT NULL AND incentive_amount IS NOT NULL AND transaction_day IS NOT NULL)
SELECT * FROM counted WHERE payment_count > 1
