"""Merging newer exports into stored judgments, and shortening the phrase lists."""

import decimal
import itertools

from pyspark.sql import functions as F

from contrail.operators.sentiment import classify, first_sense_lexicon
from contrail.plans.merge import merge_exports
from contrail.plans.phrase_tuning import remaining_phrases, tune_phrase_lists
from contrail.schema import GOLD_TWEETS, SENSES
from helpers import as_multiset, judgments_df


def test_exports_take_effect_in_order(spark):
    stored = judgments_df(spark, [
        {"judgment_id": 1, "airline": "A", "_country": "us", "negativereason_gold": "kept"}, {"judgment_id": 1, "airline": "A", "_country": "us", "negativereason_gold": "kept"},
        {"judgment_id": 2, "airline": "B", "_country": "gb"}, {"judgment_id": 3, "airline": "C", "_country": "de"}])
    first = judgments_df(spark, [{"judgment_id": 1, "airline": None, "_country": "US"}, {"judgment_id": 2, "airline": "B1"},
                                 {"judgment_id": 4, "airline": "D"}, {"judgment_id": 4, "airline": "D"}]).drop("negativereason_gold")
    second = judgments_df(spark, [{"judgment_id": 2, "airline": "B2"}, {"judgment_id": 5, "airline": "E"}, {"judgment_id": None, "airline": "F"}]).select("judgment_id", "airline")
    merged = merge_exports(stored, [first, second])
    assert merged.columns == [*stored.columns, "last_export"]
    seen = merged.select("judgment_id", "airline", "_country", "negativereason_gold", "last_export")
    assert sorted(map(tuple, seen.collect())) == [
        (1, None, "US", "kept", 1), (2, "B2", None, None, 2), (3, "C", "de", None, 0), (4, "D", None, None, 1), (5, "E", None, None, 2)]
    assert as_multiset(merge_exports(merged, [first, second]).collect()) == as_multiset(merged.collect())


def test_phrases_go_while_accuracy_holds(spark):
    """Each step equals trying every removal with the classifier itself."""
    texts = [("still great", "positive"), ("still here", "neutral"), ("no help at all", "negative"), ("thank you", "positive"),
             ("thank you for the delay", "negative"), ("great delay", "neutral"), ("excellent", "neutral"), ("", "neutral"), (None, None)]
    gold = spark.createDataFrame([(i, "A", text, label) for i, (text, label) in enumerate(texts)], GOLD_TWEETS)
    senses = spark.createDataFrame([("great", 1, decimal.Decimal("0.5"), decimal.Decimal("0"))], SENSES)
    stored = judgments_df(spark, [{"_golden": True, "text": text, "airline_sentiment_gold": label} for text, label in texts[:4]])
    lists = {"negative": ["delay", "help", "still"], "positive": ["excellent", "thank you"]}
    steps = tune_phrase_lists(gold, senses, stored, **lists)

    def correct(posts, kept):
        chosen = {name: [phrase for of, phrase in kept if of == name] for name in lists}
        labels = classify(posts, "row_id", first_sense_lexicon(senses), carry=["airline_sentiment_gold"], **chosen)
        return labels.where(F.col("sentiment_analysis") == F.col("airline_sentiment_gold")).count()

    kept = sorted(((name, phrase) for name in lists for phrase in lists[name]), key=lambda entry: entry[1])
    known = stored.withColumn("row_id", F.col("judgment_id"))
    for step in itertools.count():
        assert (steps[step].n_correct, steps[step].n_correct_stored) == (correct(gold, kept), correct(known, kept))
        trials = {entry: correct(gold, [other for other in kept if other != entry]) for entry in kept}
        if not trials or max(trials.values()) < steps[step].n_correct:
            break
        best = max(trials, key=trials.get)
        assert (steps[step + 1].list, steps[step + 1].phrase) == best
        kept.remove(best)
    assert len(steps) == step + 1 > 1
    assert sorted(remaining_phrases(steps, **lists)) == sorted(kept)
