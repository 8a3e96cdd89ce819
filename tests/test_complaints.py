"""Telling words and themes of complaints, against plain Python on posts made up for the test."""

import math
import random
from collections import Counter, defaultdict

from contrail.plans import complaints
from contrail.plans.complaints import complaint_themes, distinctive_reason_words
from helpers import judgments_df, rows_of

REASONS = ("late flight", "lost bag", "rude crew")


def made_up_complaints(n_posts=60):
    """Posts with mostly the words of one reason, some of them filed under another."""
    draw = random.Random(5)
    words = {reason: [f"{reason[:4]}{i}" for i in range(6)] for reason in REASONS}
    for unit in range(n_posts):
        subject = draw.choice(REASONS)
        text = " ".join([*draw.choices(words[subject], k=4), draw.choice(words[draw.choice(REASONS)]), "plane"])
        for _ in range(draw.choice((1, 3))):
            yield {"unit_id": unit, "airline_sentiment": "negative", "text": text,
                   "negativereason": subject if draw.random() < 0.7 else draw.choice(REASONS)}


def plain_themes(rows, rounds):
    words, given = defaultdict(set), defaultdict(Counter)
    for row in rows:
        words[row["unit_id"]] |= set(row["text"].split())
        given[row["unit_id"]][row["negativereason"]] += 1
    spread = Counter(word for post in words.values() for word in post)
    vectors = {}
    for unit, post in words.items():
        weights = {word: math.log(len(words) / spread[word]) for word in post}
        length = math.sqrt(sum(weight * weight for weight in weights.values()))
        if length:
            vectors[unit] = {word: weight / length for word, weight in weights.items()}
    start = {unit: min(given[unit], key=lambda reason: (-given[unit][reason], reason)) for unit in vectors}
    theme, centres = dict(start), {}
    for _ in range(rounds):
        for reason in set(theme.values()):
            members = [vectors[unit] for unit in vectors if theme[unit] == reason]
            centres[reason] = {word: sum(m.get(word, 0) for m in members) / len(members) for word in spread}
        for unit, vector in vectors.items():
            apart = {reason: math.dist([vector.get(word, 0) for word in spread], [centre[word] for word in spread]) for reason, centre in centres.items()}
            theme[unit] = min(reason for reason in apart if apart[reason] < min(apart.values()) + 1e-9)
    return sorted((unit, start[unit], theme[unit]) for unit in vectors)


def test_themes_equal_plain_k_means(spark):
    rows = list(made_up_complaints())
    others = [{"unit_id": 900, "airline_sentiment": "negative", "negativereason": "late flight", "text": "plane"},
              {"unit_id": 901, "airline_sentiment": "positive", "negativereason": "late flight", "text": "late0"},
              {"unit_id": 902, "airline_sentiment": "negative", "text": "late0"}]
    expected = plain_themes([*rows, others[0]], rounds=3)
    assert sorted(rows_of(complaint_themes(judgments_df(spark, [*rows, *others]), rounds=3))) == expected
    assert any(start != theme for _, start, theme in expected)
    assert 900 not in {unit for unit, _, _ in expected}


def test_themes_are_the_same_with_too_many_words_to_send(spark, monkeypatch):
    monkeypatch.setattr(complaints, "FEW_WORDS", 0)
    rows = list(made_up_complaints(30))
    assert sorted(rows_of(complaint_themes(judgments_df(spark, rows), rounds=2))) == plain_themes(rows, rounds=2)


def test_no_complaints_no_themes_and_no_words(spark):
    empty = judgments_df(spark, [{"airline_sentiment": "positive", "text": "fine"}])
    assert rows_of(complaint_themes(empty)) == [] == rows_of(distinctive_reason_words(empty))


def test_a_word_of_one_reason_tells_it_apart(spark):
    complaint = lambda unit, reason, text: {"unit_id": unit, "airline_sentiment": "negative", "negativereason": reason, "text": text}
    rows = [complaint(1, "lost bag", "bag plane"), complaint(1, "lost bag", "bag bag plane"), complaint(2, "lost bag", "plane"),
            complaint(3, "late flight", "plane"), complaint(4, "late flight", "plane")]
    # 2 ln 2 for the post with both, then 1 ln(2/3), 0 and 2 ln(4/3) for the other cells
    score = round(2 * (math.log(2) + math.log(2 / 3) + 2 * math.log(4 / 3)), 6)
    assert rows_of(distinctive_reason_words(judgments_df(spark, rows))) == [("lost bag", 1, "bag", 1, 1, score)]
