-- Accuracy on gold posts per airline, half to even at 2 places.
WITH lex AS (SELECT word, CAST(arg_min(pos_score - neg_score, sense_order) AS DECIMAL(10,6)) AS score FROM senses GROUP BY word), g AS (
  SELECT row_id, text AS raw, airline_sentiment_gold, airline, lower(replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS tc FROM gold_tweets
), toks AS (
  SELECT row_id, unnest(flatten(list_transform(list_filter(string_split_regex(tc, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda x: x <> ''), lambda p: CASE p WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [p] END))) AS word FROM g
), lv AS (
  SELECT toks.row_id, sum(lex.score) AS lexicon_score, count(lex.score) AS lexicon_count
  FROM toks JOIN lex ON toks.word = lex.word GROUP BY toks.row_id
), ph AS (
  SELECT row_id, CASE WHEN (contains(tc, 'delayed') OR contains(tc, 'delay') OR contains(tc, 'lost luggage') OR contains(tc, 'on hold') OR contains(tc, 'waited too long') OR contains(tc, 'still waiting') OR contains(tc, 'still') OR contains(tc, 'waiting') OR contains(tc, 'help') OR contains(tc, 'not happy') OR contains(tc, 'horrible service') OR contains(tc, 'worst experience') OR contains(tc, 'no help') OR contains(tc, 'angry') OR contains(tc, 'frustrated') OR contains(tc, 'reevaluate') OR contains(tc, 'long wait') OR contains(tc, 'fail') OR contains(tc, 'seriously doubt') OR contains(tc, 'no response') OR contains(tc, 'long enough') OR contains(tc, 'long')) THEN 1 ELSE 0 END AS neg,
         CASE WHEN (contains(tc, 'thank you') OR contains(tc, 'good service') OR contains(tc, 'highly recommend') OR contains(tc, 'best flight') OR contains(tc, 'satisfied') OR contains(tc, 'outstanding') OR contains(tc, 'excellent')) THEN 1 ELSE 0 END AS pos FROM g
),
labelled AS (
  SELECT g.row_id, g.raw AS text, g.airline, g.airline_sentiment_gold,
         CASE WHEN (coalesce(lv.lexicon_score, 0) + ph.pos - ph.neg) > 0 THEN 'positive' WHEN (coalesce(lv.lexicon_score, 0) + ph.pos - ph.neg) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment_analysis
  FROM g JOIN ph USING (row_id) LEFT JOIN lv USING (row_id)
), results AS (
  SELECT row_id, text, airline, sentiment_analysis, airline_sentiment_gold,
         CAST(CASE WHEN sentiment_analysis = airline_sentiment_gold THEN 1 ELSE 0 END AS INTEGER) AS accuracy_score
  FROM labelled
),
a AS (SELECT airline, CAST(count(*) AS HUGEINT) AS n, CAST(coalesce(sum(accuracy_score), 0) AS HUGEINT) AS c
      FROM results GROUP BY airline)
SELECT airline, CAST(n AS BIGINT) AS n_rows, CAST(c AS BIGINT) AS n_correct, CAST(CAST(CASE WHEN n = 0 THEN 0 ELSE
    ((c * 10000) // n) + CASE WHEN 2 * ((c * 10000) % n) > n THEN 1
                                  WHEN 2 * ((c * 10000) % n) = n AND ((c * 10000) // n) % 2 = 1 THEN 1
                                  ELSE 0 END END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS accuracy
FROM a ORDER BY airline ASC NULLS LAST
