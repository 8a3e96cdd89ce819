-- Per gold post: +1 or -1 and a count for each listed emoji present in the raw text.
SELECT row_id, CAST(CASE WHEN contains(coalesce(text, ''), chr(10084) || chr(65039)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(9786) || chr(65039)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128077)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128542)) THEN -1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128545)) THEN -1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128546)) THEN -1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128557)) THEN -1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128553)) THEN -1 ELSE 0 END AS INTEGER) AS emoji_score, CAST(CASE WHEN contains(coalesce(text, ''), chr(10084) || chr(65039)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(9786) || chr(65039)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128077)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128542)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128545)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128546)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128557)) THEN 1 ELSE 0 END + CASE WHEN contains(coalesce(text, ''), chr(128553)) THEN 1 ELSE 0 END AS INTEGER) AS emoji_count
FROM gold_tweets ORDER BY row_id
