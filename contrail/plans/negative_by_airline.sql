-- Negative judgments per airline.
SELECT airline, 'negative' AS airline_sentiment, count(*) AS count
FROM judgments WHERE airline_sentiment = 'negative'
GROUP BY airline ORDER BY count DESC, airline ASC NULLS LAST
