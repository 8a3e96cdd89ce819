-- Exact mean and median trust per channel, rounded half away from zero to 2 places.
-- The mean is rounded from integer units of 10^-15 so no double is involved.
WITH r AS (
  SELECT _channel AS channel, _trust AS trust FROM judgments WHERE _channel IS NOT NULL AND _trust IS NOT NULL
), m AS (
  SELECT channel, CAST(sum(trust) * 1000000000000000 AS HUGEINT) AS units, CAST(count(*) AS HUGEINT) AS n, median(trust) AS med
  FROM r GROUP BY channel
)
SELECT channel,
  CAST(CAST((units * 200 + n * 1000000000000000) // (2 * n * 1000000000000000) AS DECIMAL(38,0)) * 0.01
       AS DECIMAL(38,2)) AS mean_trust_score,
  CAST(round(med, 2) AS DECIMAL(38,2)) AS median_trust_score
FROM m ORDER BY channel
