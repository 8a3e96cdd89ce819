-- Per post, the label with the largest sum of worker trust (copies counted once, ties to the smallest label).
WITH j AS (
  SELECT DISTINCT judgment_id, unit_id, airline_sentiment AS label, _trust FROM judgments
  WHERE airline_sentiment IS NOT NULL
), s AS (
  SELECT unit_id, label, count(*) AS n, coalesce(sum(_trust), 0) AS label_trust FROM j GROUP BY unit_id, label
), r AS (
  SELECT unit_id, label, label_trust, sum(n) OVER (PARTITION BY unit_id) AS n_judgments,
         sum(label_trust) OVER (PARTITION BY unit_id) AS total_trust,
         row_number() OVER (PARTITION BY unit_id ORDER BY label_trust DESC, label) AS rn FROM s
)
SELECT unit_id, CAST(n_judgments AS BIGINT) AS n_judgments, label,
       CAST(label_trust AS DECIMAL(38, 15)) AS label_trust, CAST(total_trust AS DECIMAL(38, 15)) AS total_trust,
       CASE WHEN total_trust <> 0 THEN CAST(label_trust AS DOUBLE) / CAST(total_trust AS DOUBLE) END AS trust_share
FROM r WHERE rn = 1 ORDER BY unit_id
