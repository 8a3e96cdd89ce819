-- Delay counts per airline, per raw country and in total, in long form.
WITH m AS (
  SELECT airline, _country FROM judgments
  WHERE regexp_matches(text, '(delay|delayed|waiting|postponed|canceled|late|rescheduled|held|deferred)', 'i')
)
SELECT 'airline' AS section, airline AS label, count(*) AS count FROM m GROUP BY airline
UNION ALL
SELECT 'location' AS section, _country AS label, count(*) AS count FROM m GROUP BY _country
UNION ALL
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS label, count(*) AS count FROM m
