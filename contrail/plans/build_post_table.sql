-- Per post: the commonest value of each fact among its judgments (ties to the smallest), with shares.
WITH j AS (
  SELECT DISTINCT judgment_id, unit_id, created_at, airline, text, airline_sentiment, negativereason, airline_sentiment_gold FROM judgments
), posts AS (
  SELECT unit_id, count(*) AS n_judgments, min(created_at) AS first_judged, max(created_at) AS last_judged FROM j GROUP BY unit_id
), votes AS (
  SELECT unit_id, 'airline' AS fact, airline AS value FROM j WHERE airline <> ''
  UNION ALL SELECT unit_id, 'text', text FROM j WHERE text <> ''
  UNION ALL SELECT unit_id, 'gold', airline_sentiment_gold FROM j WHERE airline_sentiment_gold <> ''
  UNION ALL SELECT unit_id, 'label', airline_sentiment FROM j WHERE airline_sentiment IS NOT NULL
  UNION ALL SELECT unit_id, 'reason', negativereason FROM j WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL
), ranked AS (
  SELECT unit_id, fact, value, count(*) / sum(count(*)) OVER (PARTITION BY unit_id, fact) AS share,
         row_number() OVER (PARTITION BY unit_id, fact ORDER BY count(*) DESC, value) AS place
  FROM votes GROUP BY unit_id, fact, value
), best AS (SELECT * FROM ranked WHERE place = 1)
SELECT p.unit_id, a.value AS airline, t.value AS text, p.n_judgments, p.first_judged, p.last_judged,
       l.value AS label, CAST(l.share AS DOUBLE) AS label_share,
       CASE WHEN l.value = 'negative' THEN r.value END AS negativereason,
       CASE WHEN l.value = 'negative' THEN CAST(r.share AS DOUBLE) END AS reason_share,
       g.value AS airline_sentiment_gold
FROM posts p
LEFT JOIN best a ON a.unit_id IS NOT DISTINCT FROM p.unit_id AND a.fact = 'airline'
LEFT JOIN best t ON t.unit_id IS NOT DISTINCT FROM p.unit_id AND t.fact = 'text'
LEFT JOIN best g ON g.unit_id IS NOT DISTINCT FROM p.unit_id AND g.fact = 'gold'
LEFT JOIN best l ON l.unit_id IS NOT DISTINCT FROM p.unit_id AND l.fact = 'label'
LEFT JOIN best r ON r.unit_id IS NOT DISTINCT FROM p.unit_id AND r.fact = 'reason'
