-- Negative judgments per raw country (shown trimmed), share of the total, and the top reason
-- of the raw country equal to the trimmed label. Shares are rounded half up from integers.
WITH neg AS (
  SELECT _country, negativereason FROM judgments
  WHERE airline_sentiment = 'negative' AND _country IS NOT NULL AND _country <> 'unknown'
), counts AS (
  SELECT _country, count(*) AS complaint_count FROM neg WHERE _country <> 'country' GROUP BY _country
), tot AS (
  SELECT sum(complaint_count) AS total FROM counts
), reasons AS (
  SELECT _country, negativereason, count(*) AS n FROM neg GROUP BY _country, negativereason
), top AS (
  SELECT _country, negativereason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY _country ORDER BY n DESC, negativereason ASC NULLS LAST) AS rn
    FROM reasons) WHERE rn = 1
)
SELECT trim(c._country) AS country, c.complaint_count,
       CAST(CAST((c.complaint_count * 20000 + tot.total) // (2 * tot.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS percentage_of_total,
       coalesce(t.top_reason, 'N/A') AS top_complaint_reason
FROM counts c CROSS JOIN tot LEFT JOIN top t ON trim(c._country) = t._country
ORDER BY complaint_count DESC, country
