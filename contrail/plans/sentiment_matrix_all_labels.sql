-- Judgments per airline for each exact label, in wide form.
SELECT airline,
  count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive
FROM judgments WHERE airline_sentiment IN ('negative', 'neutral', 'positive')
GROUP BY airline ORDER BY negative DESC, airline ASC NULLS LAST
