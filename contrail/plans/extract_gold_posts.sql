-- Distinct gold posts of the stored judgments with their gold label.
SELECT DISTINCT unit_id, text, airline_sentiment_gold FROM judgments
  WHERE _golden AND airline_sentiment_gold IS NOT NULL
