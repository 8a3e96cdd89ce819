-- Each worker's accuracy on gold questions, each judgment once; gold labels may list answers.
WITH g AS (
  SELECT DISTINCT judgment_id, worker_id, airline_sentiment, airline_sentiment_gold FROM judgments
  WHERE airline_sentiment_gold IS NOT NULL
)
SELECT worker_id, count(*) AS n_gold,
       count(*) FILTER (WHERE coalesce(list_contains(string_split(airline_sentiment_gold, chr(10)), airline_sentiment), false)) AS n_correct,
       CAST(count(*) FILTER (WHERE coalesce(list_contains(string_split(airline_sentiment_gold, chr(10)), airline_sentiment), false)) AS DOUBLE) / count(*) AS accuracy
FROM g GROUP BY worker_id ORDER BY worker_id
