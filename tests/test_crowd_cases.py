"""Hand-worked crowd cases: copies of a judgment, missing trust, ties and missing labels."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from contrail.plans import crowd
from helpers import judgments_df, rows_of


def crowd_rows(spark):
    # Invented judgments of three posts; judgment 2 arrived twice.
    rows = [
        # post 1: two 'negative' with trust 0.4 + 0.3, one 'positive' with 0.9 -> positive by trust,
        # negative by count.
        (1, 1, "negative", "0.4"), (2, 1, "negative", "0.3"), (2, 1, "negative", "0.3"), (3, 1, "positive", "0.9"),
        # post 2: equal trust on 'neutral' and 'negative' -> the smaller label wins; a missing
        # trust adds nothing; a missing label is left out.
        (4, 2, "neutral", "0.5"), (5, 2, "negative", "0.5"), (6, 2, "positive", None), (7, 2, None, "0.9"),
        # post 3: no trust at all -> share is missing, the smallest label wins.
        (8, 3, "positive", None), (9, 3, "negative", None),
    ]
    return judgments_df(spark, [
        {"judgment_id": jid, "unit_id": unit, "airline_sentiment": label,
         "_trust": None if trust is None else Decimal(trust)} for jid, unit, label, trust in rows])


def test_trust_weighted_post_label(spark):
    got = rows_of(crowd.trust_weighted_post_label(crowd_rows(spark)))
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in got] == [
        (1, 3, "positive", Decimal("0.9"), Decimal("1.6")),
        (2, 3, "negative", Decimal("0.5"), Decimal("1.0")),
        (3, 2, "negative", Decimal("0"), Decimal("0")),
    ]
    assert abs(got[0][5] - 0.9 / 1.6) < 1e-12 and got[1][5] == 0.5 and got[2][5] is None


def test_majority_label_counts_each_judgment_once(spark):
    got = rows_of(crowd.post_majority_sentiment(crowd_rows(spark)))
    assert [(r[0], r[1], r[2]) for r in got] == [(1, 3, "negative"), (2, 3, "negative"), (3, 2, "negative")]


def test_missing_post_id_is_a_post_of_its_own(spark):
    # Invented judgments: two without a post id, one of a real post.
    df = judgments_df(spark, [
        {"judgment_id": 1, "unit_id": None, "airline_sentiment": "neutral", "_trust": Decimal("0.2")},
        {"judgment_id": 2, "unit_id": None, "airline_sentiment": "neutral", "_trust": Decimal("0.3")},
        {"judgment_id": 3, "unit_id": 5, "airline_sentiment": "positive", "_trust": Decimal("0.9")},
    ])
    got = rows_of(crowd.post_majority_sentiment(df))
    assert len(got) == 2 and set(got) == {(5, 1, "positive", 1.0), (None, 2, "neutral", 1.0)}
    got = [r[:5] for r in rows_of(crowd.trust_weighted_post_label(df))]
    assert len(got) == 2 and set(got) == {
        (5, 1, "positive", Decimal("0.9"), Decimal("0.9")), (None, 2, "neutral", Decimal("0.5"), Decimal("0.5"))}


def test_agreement_beyond_chance(spark):
    from contrail.plans.crowd import annotator_agreement

    # Made-up labels: post 1 has two that agree and one that doesn't, post 2 two that agree.
    labels = [(1, "negative"), (1, "negative"), (1, "neutral"), (2, "neutral"), (2, "neutral"), (3, "positive")]
    rows = [{"unit_id": unit, "airline": "A", "airline_sentiment": label} for unit, label in labels]
    # pairs that differ: 4 in post 1, so 4 / 2 = 2; among all five labels 2 * 2 * 3 = 12, so 12 / 4 = 3
    assert rows_of(annotator_agreement(judgments_df(spark, rows))) == [("A", 2, 5, 0.333333)]


def test_sessions_end_at_long_pauses_and_cross_midnight(spark):
    # Made-up judgments of one worker around midnight; the pause of exactly 30 minutes ends no session.
    start = datetime(2026, 3, 1, 23, 50, tzinfo=timezone.utc)
    made = [(0, "neutral", None), (4, "neutral", "neutral"), (12, "neutral", "negative\nneutral"), (42, None, "neutral"), (42, None, None),
            (73, "positive", None), (3000, None, "positive")]
    rows = [{"judgment_id": i, "worker_id": 7, "created_at": start + timedelta(minutes=m), "airline_sentiment": label, "airline_sentiment_gold": gold}
            for i, (m, label, gold) in enumerate(made)]
    found = crowd.worker_sessions(judgments_df(spark, [*rows[::-1], rows[2]])).orderBy("session_start")
    seconds = [(int(r[1].timestamp() - start.timestamp()) // 60, int(r[2].timestamp() - start.timestamp()) // 60, *r[3:]) for r in rows_of(found)]
    # gaps of the first session: 4, 8, 30 and 0 minutes
    assert seconds == [(0, 42, 5, 360.0, 3, 3, 2), (73, 73, 1, None, 1, 0, 0), (3000, 3000, 1, None, 0, 1, 0)]


def test_gold_posts_that_good_workers_get_wrong_are_suspect(spark):
    # Made-up answers: worker 1 is right at posts 1 and 2, worker 2 wrong there; at post 3 it is the other way round.
    answers = [(1, 1, "neutral"), (2, 1, "neutral"), (3, 1, "negative"), (1, 2, None), (2, 2, "positive"), (3, 2, "neutral"), (4, 3, "negative")]
    rows = [{"judgment_id": i, "unit_id": unit, "worker_id": worker, "airline_sentiment": label, "airline_sentiment_gold": "neutral"}
            for i, (unit, worker, label) in enumerate(answers)]
    found = sorted(rows_of(crowd.audit_gold_posts(judgments_df(spark, [*rows, rows[0]]))))
    assert found == [(1, 2, 1, 0.5, 0.5, None, False), (2, 2, 1, 0.5, 0.5, "positive", False),
                     (3, 2, 1, 0.0, 1.0, "negative", True), (4, 1, 0, None, None, "negative", False)]
