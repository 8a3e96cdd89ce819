-- Judgments of each exact label, and all judgments, per airline per UTC day of created_at.
SELECT airline, CAST(timezone('UTC', created_at) AS DATE) AS day,
  count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive,
  count(*) AS n_judgments
FROM judgments
GROUP BY 1, 2 ORDER BY day ASC NULLS LAST, airline ASC NULLS LAST
