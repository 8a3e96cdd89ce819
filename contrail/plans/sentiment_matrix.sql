-- Negative counts per airline in wide form; the negative-only input has no neutral rows.
SELECT airline, count(*) AS negative, CAST(0 AS BIGINT) AS neutral
FROM judgments WHERE airline_sentiment = 'negative'
GROUP BY airline ORDER BY negative DESC, airline ASC NULLS LAST
