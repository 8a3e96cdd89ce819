-- Number of judgments whose text holds a delay keyword.
SELECT count(*) AS total_delays
FROM judgments
WHERE regexp_matches(text, '(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)', 'i')
