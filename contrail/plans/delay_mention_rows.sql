-- The judgments whose text holds a delay keyword.
SELECT judgment_id, airline, _country, text
FROM judgments
WHERE regexp_matches(text, '(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)', 'i')
