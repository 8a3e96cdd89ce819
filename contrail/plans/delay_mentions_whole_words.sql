-- Delay keywords standing as whole words: no letter, digit or underscore on either side.
SELECT airline, count(*) AS count
FROM judgments
WHERE regexp_matches(text,
  '(^|[^\p{L}\p{Nd}_])(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)([^\p{L}\p{Nd}_]|$)', 'i')
GROUP BY airline
ORDER BY count DESC, airline ASC NULLS LAST
