-- Gold posts with the skill of the workers who are right and wrong there, measured on other gold posts.
WITH answers AS (
  SELECT DISTINCT judgment_id, unit_id, worker_id, airline_sentiment AS label,
         coalesce(list_contains(string_split(airline_sentiment_gold, chr(10)), airline_sentiment), false) AS correct
  FROM judgments WHERE airline_sentiment_gold IS NOT NULL
), skilled AS (
  SELECT *, (sum(correct::INT) OVER worker - sum(correct::INT) OVER post)::DOUBLE / nullif(count(*) OVER worker - count(*) OVER post, 0) AS skill
  FROM answers WINDOW worker AS (PARTITION BY worker_id), post AS (PARTITION BY worker_id, unit_id)
), common AS (
  SELECT unit_id, label FROM answers WHERE NOT correct AND label IS NOT NULL GROUP BY unit_id, label
  QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY count(*) DESC, label) = 1
), posts AS (
  SELECT unit_id, count(*) AS n_answers, count(*) FILTER (WHERE correct) AS n_correct,
         avg(skill) FILTER (WHERE correct) AS right_skill, avg(skill) FILTER (WHERE NOT correct) AS wrong_skill
  FROM skilled GROUP BY unit_id
)
SELECT posts.*, common.label AS common_wrong_label, coalesce(wrong_skill > right_skill + 1e-9, false) AS suspect
FROM posts LEFT JOIN common USING (unit_id)
