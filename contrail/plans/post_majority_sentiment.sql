-- Per post, the label most of its judgments give (ties to the smallest) and its share.
WITH j AS (
  SELECT DISTINCT judgment_id, unit_id, airline_sentiment AS label FROM judgments WHERE airline_sentiment IS NOT NULL
), c AS (
  SELECT unit_id, label, count(*) AS n FROM j GROUP BY unit_id, label
), r AS (
  SELECT unit_id, label, n, sum(n) OVER (PARTITION BY unit_id) AS total,
         row_number() OVER (PARTITION BY unit_id ORDER BY n DESC, label) AS rn FROM c
)
SELECT unit_id, CAST(total AS BIGINT) AS n_judgments, label, CAST(n AS DOUBLE) / total AS label_share
FROM r WHERE rn = 1 ORDER BY unit_id
