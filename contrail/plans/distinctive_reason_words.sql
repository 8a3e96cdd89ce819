-- Words that set a complaint reason apart, by the log-likelihood ratio over posts.
WITH g AS (SELECT row_number() OVER () AS rid, judgment_id, lower(replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS tc FROM judgments WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL AND unit_id IS NOT NULL),
t AS (SELECT rid, judgment_id, flatten(list_transform(list_filter(string_split_regex(tc, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda x: x <> ''), lambda p: CASE p WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [p] END)) AS toks FROM g),
tokens AS (SELECT DISTINCT judgment_id, unnest(toks) AS word FROM t),
j AS (
  SELECT DISTINCT judgment_id, unit_id, negativereason FROM judgments
  WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL AND unit_id IS NOT NULL
), pr AS (SELECT DISTINCT unit_id, negativereason FROM j),
pw AS (SELECT DISTINCT unit_id, word FROM j JOIN tokens USING (judgment_id)),
n AS (SELECT count(DISTINCT unit_id) AS n FROM j),
r AS (SELECT negativereason, count(*) AS r FROM pr GROUP BY ALL),
w AS (SELECT word, count(*) AS w FROM pw GROUP BY ALL),
o AS (SELECT negativereason, word, count(*) AS o FROM pr JOIN pw USING (unit_id) GROUP BY ALL),
cells AS (
  SELECT negativereason, word, o AS n_posts, w AS n_posts_all,
         unnest([o, r - o, w - o, n - r - w + o]) AS seen,
         unnest([r * w / n, r * (n - w) / n, (n - r) * w / n, (n - r) * (n - w) / n]) AS expected
  FROM o JOIN r USING (negativereason) JOIN w USING (word), n WHERE o * n > w * r
), scores AS (
  SELECT negativereason, word, n_posts, n_posts_all,
         round(2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END), 6) AS score
  FROM cells GROUP BY ALL
)
SELECT negativereason, row_number() OVER (PARTITION BY negativereason ORDER BY score DESC, word) AS rank, word, n_posts, n_posts_all, score
FROM scores QUALIFY rank <= 20
