-- Unrounded mean trust per airline over all judgments.
SELECT airline, CAST(avg(_trust) AS DOUBLE) AS avg_trust
FROM judgments GROUP BY airline
ORDER BY avg_trust DESC NULLS FIRST, airline ASC NULLS LAST
