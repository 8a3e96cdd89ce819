-- Airline values among negative judgments.
SELECT DISTINCT airline FROM judgments WHERE airline_sentiment = 'negative'
ORDER BY airline ASC NULLS LAST
