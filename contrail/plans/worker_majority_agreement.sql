-- Per channel: judgments (each once) agreeing with their post's majority label.
WITH j AS (
  SELECT DISTINCT judgment_id, unit_id, _channel AS channel, airline_sentiment AS label FROM judgments
  WHERE airline_sentiment IS NOT NULL
), c AS (
  SELECT unit_id, label, count(*) AS n FROM j GROUP BY unit_id, label
), m AS (
  SELECT unit_id, label AS majority FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY n DESC, label) AS rn FROM c) WHERE rn = 1
)
SELECT channel, count(*) AS n_judgments, count(*) FILTER (WHERE label = majority) AS n_agree,
       CAST(count(*) FILTER (WHERE label = majority) AS DOUBLE) / count(*) AS agreement
FROM j JOIN m USING (unit_id) GROUP BY channel ORDER BY channel ASC NULLS LAST
