-- Working sessions of each worker, cut at pauses of more than 30 minutes, each judgment once.
WITH judged AS (
  SELECT DISTINCT judgment_id, worker_id, created_at, airline_sentiment AS label, airline_sentiment_gold AS gold FROM judgments
), timed AS (
  SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER w) AS gap, lag(label) OVER w AS last_label
  FROM judged WINDOW w AS (PARTITION BY worker_id ORDER BY created_at, judgment_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000000) OVER w AS session,
         count(*) FILTER (WHERE gap IS NULL OR gap > 1800000000 OR label IS DISTINCT FROM last_label) OVER w AS run
  FROM timed WINDOW w AS (PARTITION BY worker_id ORDER BY created_at, judgment_id ROWS UNBOUNDED PRECEDING)
), runs AS (
  SELECT worker_id, session, max(same) AS longest FROM (SELECT worker_id, session, run, count(label) AS same FROM numbered GROUP BY ALL) GROUP BY ALL
)
SELECT worker_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_judgments,
       median(gap) FILTER (WHERE gap <= 1800000000) / 1000000 AS median_gap_seconds, any_value(longest) AS longest_same_label,
       count(gold) AS n_gold, count(*) FILTER (WHERE list_contains(string_split(gold, chr(10)), label)) AS n_correct
FROM numbered JOIN runs USING (worker_id, session) GROUP BY worker_id, session
