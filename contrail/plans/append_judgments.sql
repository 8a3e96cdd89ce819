-- An empty target after one append of every judgment holds exactly the stored rows.
SELECT judgment_id, unit_id, worker_id, created_at, loaded_at, _golden, _channel, _trust, _country,
       airline_sentiment, negativereason, airline, airline_sentiment_gold, negativereason_gold, text
FROM judgments
