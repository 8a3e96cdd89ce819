-- Number of results (one per gold post) and pages of twenty.
SELECT count(*) AS total_count, CAST((count(*) + 19) // 20 AS BIGINT) AS total_pages FROM gold_tweets
