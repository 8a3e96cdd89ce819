-- The ten raw country values with most negative judgments.
SELECT _country AS country, count(*) AS complaints_count
FROM judgments WHERE airline_sentiment = 'negative'
GROUP BY _country ORDER BY complaints_count DESC, country ASC NULLS LAST
LIMIT 10
