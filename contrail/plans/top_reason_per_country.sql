-- Commonest reason (missing included) of negative judgments per raw country, ties to the smallest reason.
WITH c AS (
  SELECT _country, negativereason, count(*) AS n FROM judgments
  WHERE airline_sentiment = 'negative' AND _country IS NOT NULL AND _country <> 'unknown'
  GROUP BY _country, negativereason
), r AS (
  SELECT *, row_number() OVER (PARTITION BY _country ORDER BY n DESC, negativereason ASC NULLS LAST) AS rn FROM c
)
SELECT _country AS country, negativereason AS top_reason, n AS reason_count FROM r WHERE rn = 1
ORDER BY country
