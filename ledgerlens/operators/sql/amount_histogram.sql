WITH v AS (SELECT CAST(incentive_amount AS DOUBLE) AS x FROM transactions WHERE incentive_amount IS NOT NULL),
r AS (SELECT min(x) AS mn, max(x) AS mx, avg(x) AS mean_value FROM v),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
             mean_value FROM r),
e AS (
  SELECT i AS bin, (i - 1) * ((hi - lo) / 40.0) + lo AS bin_lower,
    CASE WHEN i = 40 THEN hi ELSE i * ((hi - lo) / 40.0) + lo END AS bin_upper, mean_value
  FROM (SELECT range AS i FROM range(1, 41)) bins, b
), c AS (
  SELECT e.bin, count(v.x) AS frequency FROM e LEFT JOIN v
    ON v.x >= e.bin_lower AND (v.x < e.bin_upper OR (e.bin = 40 AND v.x <= e.bin_upper))
  GROUP BY e.bin
)
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_lower, e.bin_upper, CAST(c.frequency AS BIGINT) AS frequency, e.mean_value
FROM e JOIN c ON e.bin = c.bin ORDER BY bin
