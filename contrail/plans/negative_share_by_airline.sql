-- Per airline: all judgments, the exactly-negative ones, and their share.
SELECT airline, count(*) AS n_judgments, count(*) FILTER (WHERE airline_sentiment = 'negative') AS n_negative,
       CAST(count(*) FILTER (WHERE airline_sentiment = 'negative') AS DOUBLE) / count(*) AS negative_share
FROM judgments GROUP BY airline ORDER BY negative_share DESC, airline ASC NULLS LAST
