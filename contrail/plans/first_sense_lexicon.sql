-- One exact score per distinct word: positive minus negative score of its first sense.
WITH lex AS (SELECT word, CAST(arg_min(pos_score - neg_score, sense_order) AS DECIMAL(10,6)) AS score FROM senses GROUP BY word)
SELECT word, score FROM lex ORDER BY word
