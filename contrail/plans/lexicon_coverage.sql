-- Share of token occurrences the lexicon knows.
WITH g AS (SELECT row_number() OVER () AS rid, judgment_id, lower(replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS tc FROM judgments),
t AS (SELECT rid, judgment_id, flatten(list_transform(list_filter(string_split_regex(tc, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda x: x <> ''), lambda p: CASE p WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [p] END)) AS toks FROM g),
tokens AS (SELECT rid, judgment_id, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos FROM t), lex AS (SELECT word, CAST(arg_min(pos_score - neg_score, sense_order) AS DECIMAL(10,6)) AS score FROM senses GROUP BY word)
SELECT count(*) AS n_tokens, count(lex.word) AS n_known,
       CASE WHEN count(*) > 0 THEN CAST(count(lex.word) AS DOUBLE) / count(*) END AS coverage
FROM tokens LEFT JOIN lex ON tokens.word = lex.word
