-- Country complaints keyed by the country code trimmed of outer whitespace and upper-cased.
WITH neg AS (
  SELECT upper(regexp_replace(_country, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'))
           AS country, negativereason
  FROM judgments WHERE airline_sentiment = 'negative'
), kept AS (
  SELECT * FROM neg WHERE country IS NOT NULL AND country <> '' AND country NOT IN ('UNKNOWN', 'COUNTRY')
), counts AS (
  SELECT country, count(*) AS complaint_count FROM kept GROUP BY country
), tot AS (
  SELECT sum(complaint_count) AS total FROM counts
), top AS (
  SELECT country, negativereason AS top_reason FROM (
    SELECT country, negativereason,
           row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, negativereason ASC NULLS LAST) AS rn
    FROM kept GROUP BY country, negativereason) WHERE rn = 1
)
SELECT c.country, c.complaint_count,
       CAST(CAST((c.complaint_count * 20000 + tot.total) // (2 * tot.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS percentage_of_total,
       coalesce(t.top_reason, 'N/A') AS top_complaint_reason
FROM counts c CROSS JOIN tot LEFT JOIN top t ON c.country = t.country
ORDER BY complaint_count DESC, country
