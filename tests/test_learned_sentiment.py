"""The learned classifier against plain counts, and its accuracy on gold posts it has not seen."""

import math

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import learned_sentiment as learned
from helpers import judgments_df


def made_up_judgments(spark):
    texts = [("bad flight", "negative"), ("bad flight", "negative"), ("bad flight", "positive"), ("good flight", "positive"),
             ("bad food", "negative"), ("good crew", "positive"), ("good crew", "Positive"), ("seen before", "negative"), (None, "neutral")]
    rows = [{"text": text, "airline_sentiment": label} for text, label in texts]
    return judgments_df(spark, [*rows, dict(rows[0], judgment_id=1)])


def test_model_holds_the_log_probabilities_of_terms(spark):
    texts = learned.labelled_texts(made_up_judgments(spark), spark.createDataFrame([("seen before",), (None,)], "text string"))
    assert {row.text: row.negative for row in texts.collect()} == {"bad flight": 2 / 3, "good flight": 0, "bad food": 1, "good crew": 0}
    model = {row.term: row for row in learned.train(texts).collect()}
    assert set(model) == {None, "bad", "good", "flight"}
    assert model["bad"].negative == pytest.approx(math.log((5 / 3 + 0.5) / (5 / 3 + 1)))
    assert model[None].positive == pytest.approx(math.log((7 / 3 + 0.5) / (4 + 1.5)))
    new = spark.createDataFrame([("so bad",), ("GOOD!",), ("",), ("unknown words",)], "text string")
    labels = {row.text: row.learned_label for row in learned.label_texts(new, learned.train(texts)).collect()}
    assert labels == {"so bad": "negative", "GOOD!": "positive", "": "positive", "unknown words": "positive"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_right_at_least_as_often_as_the_lexicon(spark, data_dir, scratch, scale):
    found = jobs.train_sentiment_classifier(spark, f"{data_dir}/{scale}", scratch)
    assert found.columns == ["row_id", "airline_sentiment_gold", "lexicon_label", "learned_label"]
    assert found.count() == found.select("row_id").distinct().count() == spark.read.parquet(f"{data_dir}/{scale}/gold_tweets.parquet").count()
    right = found.agg(*[F.count(F.when(F.col(name) == F.col("airline_sentiment_gold"), 1)) for name in ("lexicon_label", "learned_label")]).first()
    assert right[1] >= right[0] and found.where("learned_label is null").isEmpty()
    # the stored model alone labels new texts
    again = learned.label_texts(spark.createDataFrame([("thank you",)], "text string"), spark.read.parquet(scratch))
    assert again.first().learned_label == "positive"
