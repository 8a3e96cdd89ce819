-- The five charts of the detailed analysis page in long form.
WITH nba AS (
  SELECT airline, count(*) AS n FROM judgments WHERE airline_sentiment = 'negative' GROUP BY airline
), tc AS (
  SELECT _country, count(*) AS n FROM judgments WHERE airline_sentiment = 'negative' GROUP BY _country
  ORDER BY n DESC, _country ASC NULLS LAST LIMIT 10
)
SELECT 'negative_by_airline' AS chart, airline AS label, 'negative' AS series, CAST(n AS DOUBLE) AS value FROM nba
UNION ALL SELECT 'sentiment_matrix', airline, 'negative', CAST(n AS DOUBLE) FROM nba
UNION ALL SELECT 'sentiment_matrix', airline, 'neutral', CAST(0 AS DOUBLE) FROM nba
UNION ALL SELECT 'avg_trust_by_airline', airline, 'avg_trust', CAST(avg(_trust) AS DOUBLE) FROM judgments GROUP BY airline
UNION ALL SELECT 'top_complaint_countries', _country, 'complaints', CAST(n AS DOUBLE) FROM tc
UNION ALL SELECT 'negative_reasons', negativereason, 'count', CAST(count(*) AS DOUBLE) FROM judgments
  WHERE negativereason IS NOT NULL GROUP BY negativereason
