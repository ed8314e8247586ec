WITH st AS (
  SELECT avg(CAST(incentive_amount AS DOUBLE)) AS m, stddev_samp(CAST(incentive_amount AS DOUBLE)) AS sd
  FROM transactions
), z AS (
  SELECT t.*, round_even((CAST(t.incentive_amount AS DOUBLE) - st.m) / st.sd * 100.0, 0) / 100.0 AS z_score
  FROM transactions t, st WHERE t.incentive_amount IS NOT NULL AND st.sd <> 0
)
SELECT round_even((st.m) * 100.0, 0) / 100.0 AS mean_value, round_even((st.sd) * 100.0, 0) / 100.0 AS std_value,
       CAST((SELECT count(*) FROM z WHERE abs(z_score) > 3.0) AS BIGINT) AS anomaly_count
FROM st
