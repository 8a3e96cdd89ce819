-- Judgments whose text holds a delay keyword, per raw worker country as stored.
SELECT _country AS location, count(*) AS count
FROM judgments
WHERE regexp_matches(text, '(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)', 'i')
GROUP BY _country
ORDER BY count DESC, location ASC NULLS LAST
