-- Judgments per non-missing reason, of any sentiment.
SELECT negativereason AS reason, count(*) AS count
FROM judgments WHERE negativereason IS NOT NULL
GROUP BY negativereason ORDER BY count DESC, reason
