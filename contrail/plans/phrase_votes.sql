-- Per gold post: any negative and any positive stock phrase as a substring of the cleaned text.
WITH g AS (SELECT row_id, lower(replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS tc FROM gold_tweets)
SELECT row_id, CASE WHEN (contains(tc, 'delayed') OR contains(tc, 'delay') OR contains(tc, 'lost luggage') OR contains(tc, 'on hold') OR contains(tc, 'waited too long') OR contains(tc, 'still waiting') OR contains(tc, 'still') OR contains(tc, 'waiting') OR contains(tc, 'help') OR contains(tc, 'not happy') OR contains(tc, 'horrible service') OR contains(tc, 'worst experience') OR contains(tc, 'no help') OR contains(tc, 'angry') OR contains(tc, 'frustrated') OR contains(tc, 'reevaluate') OR contains(tc, 'long wait') OR contains(tc, 'fail') OR contains(tc, 'seriously doubt') OR contains(tc, 'no response') OR contains(tc, 'long enough') OR contains(tc, 'long')) THEN 1 ELSE 0 END AS negative_phrase,
       CASE WHEN (contains(tc, 'thank you') OR contains(tc, 'good service') OR contains(tc, 'highly recommend') OR contains(tc, 'best flight') OR contains(tc, 'satisfied') OR contains(tc, 'outstanding') OR contains(tc, 'excellent')) THEN 1 ELSE 0 END AS positive_phrase
FROM g ORDER BY row_id
