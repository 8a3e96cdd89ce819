"""Hand-worked scoring cases with a toy lexicon of invented scores."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail import schema as S
from contrail.functions.text import clean_text
from contrail.plans import scoring
from contrail.sources.tables import read_table
from helpers import rows_of

# Invented senses; the second sense of "good" must be ignored.
SENSES = [
    ("good", 1, "0.750", "0.000"), ("good", 2, "0.000", "0.875"),
    ("bad", 1, "0.000", "0.625"), ("love", 1, "0.625", "0.000"),
    ("not", 1, "0.000", "0.625"), ("flight", 1, "0.000", "0.000"),
]

# (row_id, text, expected clean text, score, count, label, gold)
CASES = [
    (1, "Good flight", "good flight", "0.75", 2, "positive", "positive"),
    (2, "bad bad good", "bad bad good", "-0.5", 3, "negative", "negative"),
    (3, "love bad", "love bad", "0", 2, "neutral", "neutral"),
    (4, "I belong here", "i belong here", "-1", 1, "negative", "neutral"),
    (5, "dissatisfied", "dissatisfied", "1", 1, "positive", "negative"),
    (6, "Thank you, still waiting", "thank you still waiting", "0", 2, "neutral", "negative"),
    (7, "on-hold Café", "onhold café", "0", 0, "neutral", "negative"),
    (8, "❤️", "", "0", 0, "neutral", "positive"),
    (9, "http://example.com/delay good", "good", "0.75", 1, "positive", "positive"),
    (10, "cannot", "cannot", "-0.625", 1, "negative", "negative"),
    (11, "", "", "0", 0, "neutral", "neutral"),
    (12, None, "", "0", 0, "neutral", None),
]


@pytest.fixture(scope="module")
def senses(spark):
    return spark.createDataFrame([(w, o, Decimal(p), Decimal(n)) for w, o, p, n in SENSES], S.SENSES)


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame([(r, "A", t, g) for r, t, _, _, _, _, g in CASES], S.GOLD_TWEETS)


def test_clean_text_cases(gold):
    got = dict(rows_of(gold.select("row_id", clean_text(F.col("text")))))
    assert got == {r: c for r, _, c, *_ in CASES}


def test_first_sense_lexicon_ignores_later_senses(senses):
    got = dict(rows_of(scoring.first_sense_lexicon(senses)))
    assert got["good"] == Decimal("0.750000")
    assert got["not"] == Decimal("-0.625000")


def test_classify_scores_counts_labels(gold, senses):
    got = {r[0]: r[1:] for r in rows_of(scoring.classify_sentiment(gold, senses))}
    for row_id, _, _, score, count, label, _ in CASES:
        assert got[row_id] == (Decimal(score), count, label), row_id


def test_emoji_switch_changes_only_heart(gold, senses):
    off = dict((r[0], r[3]) for r in rows_of(scoring.classify_sentiment(gold, senses)))
    on = dict((r[0], r[3]) for r in rows_of(scoring.classify_with_emoji(gold, senses)))
    assert on[8] == "positive" and off[8] == "neutral"
    assert {k: v for k, v in on.items() if k != 8} == {k: v for k, v in off.items() if k != 8}


def test_emoji_votes_count_each_listed_emoji_once(spark):
    texts = [(1, "❤️❤️ \U0001f621"), (2, "❤ bare heart"), (3, None), (4, "\U0001f44d\U0001f62d\U0001f629")]
    df = spark.createDataFrame([(r, "A", t, None) for r, t in texts], S.GOLD_TWEETS)
    got = {r[0]: r[1:] for r in rows_of(scoring.gold_emoji_votes(df))}
    assert got == {1: (0, 2), 2: (0, 0), 3: (0, 0), 4: (-1, 3)}


def test_phrase_votes_substring_and_whole_words(gold):
    sub = {r[0]: r[1:] for r in rows_of(scoring.gold_phrase_votes(gold))}
    whole = {r[0]: r[1:] for r in rows_of(scoring.gold_phrase_votes(gold, whole_words=True))}
    assert sub[4] == (1, 0) and whole[4] == (0, 0)      # 'belong' holds 'long'
    assert sub[5] == (0, 1) and whole[5] == (0, 0)      # 'dissatisfied' holds 'satisfied'
    assert sub[6] == (1, 1) and whole[6] == (1, 1)      # 'thank you', 'still waiting'
    assert all(whole[k][0] <= sub[k][0] and whole[k][1] <= sub[k][1] for k in sub)


def test_lexicon_votes_repeats_and_zero_words(gold, senses):
    got = {r[0]: r[1:] for r in rows_of(scoring.gold_lexicon_votes(gold, senses))}
    assert got[1] == (Decimal("0.75"), 2)
    assert got[2] == (Decimal("-0.5"), 3)
    assert got[12] == (Decimal("0"), 0)


def test_results_accuracy_and_pages(gold, senses, scratch):
    target = f"{scratch}/results"
    report = scoring.score_and_store(gold, senses, target)
    assert (report.n_rows, report.n_correct) == (12, 6)
    results = read_table(gold.sparkSession, target, S.SENTIMENT_RESULTS)
    assert rows_of(scoring.overall_accuracy(results)) == [(Decimal("50.00"),)]
    assert rows_of(scoring.result_page_count(results, 5)) == [(12, 3)]
    assert [r[0] for r in rows_of(scoring.result_page(results, 3, 5))] == [11, 12]
    assert rows_of(scoring.result_page(results, 4, 5)) == []
    with pytest.raises(ValueError):
        scoring.result_page(results, 0, 5)
    # Replacing again gives the same rows.
    scoring.score_and_store(gold, senses, target)
    assert read_table(gold.sparkSession, target, S.SENTIMENT_RESULTS).count() == 12


def test_results_page_view_carries_totals(gold, senses):
    results = scoring.score_results(gold, senses)
    rows = rows_of(scoring.results_page_view(results, 1, 5))
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert {r[5:] for r in rows} == {(12, 3, Decimal("50.00"))}


def test_accuracy_rounds_half_to_even(spark):
    # 1 correct of 32 is 3.125 %, which rounds to 3.12.
    rows = [(i, "A", "good", "positive" if i == 0 else "negative") for i in range(32)]
    results = spark.createDataFrame(
        [(i, t, "positive", g, 1 if g == "positive" else 0) for i, _, t, g in rows], S.SENTIMENT_RESULTS)
    assert rows_of(scoring.overall_accuracy(results)) == [(Decimal("3.12"),)]
    assert rows_of(scoring.overall_accuracy(results.limit(0))) == [(Decimal("0.00"),)]


def test_confusion_sums_to_rows(gold, senses):
    conf = rows_of(scoring.classifier_confusion(scoring.score_results(gold, senses)))
    assert sum(r[2] for r in conf) == 12
    assert sum(r[2] for r in conf if r[0] == r[1]) == 6
