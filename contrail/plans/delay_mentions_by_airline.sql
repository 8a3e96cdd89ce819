-- Judgments whose text holds a delay keyword (substring, case ignored), per airline.
SELECT airline, count(*) AS count
FROM judgments
WHERE regexp_matches(text, '(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)', 'i')
GROUP BY airline
ORDER BY count DESC, airline ASC NULLS LAST
