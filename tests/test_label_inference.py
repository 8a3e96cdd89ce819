"""Estimated labels and error rates against the same rounds in plain Python, on made-up judgments."""

import math
from collections import Counter

import numpy as np
import pytest

from contrail import jobs
from contrail.operators.stored import laid_out
from contrail.plans.label_inference import infer_post_labels
from helpers import judgments_df

LABELS = ("negative", "neutral", "positive")


def plain_rounds(votes, rounds=10):
    """``votes`` lists (post, worker, label number)."""
    posts = sorted({u for u, _, _ in votes})
    p = {u: [sum(v == (u, w, k) for v in votes for w in [v[1]]) / sum(v[0] == u for v in votes) for k in range(3)] for u in posts}
    for _ in range(rounds):
        prior = [sum(p[u][k] for u in posts) / len(posts) for k in range(3)]
        said, total = Counter(), Counter()
        for u, w, label in votes:
            for k in range(3):
                said[w, k, label] += p[u][k]
                total[w, k] += p[u][k]
        c = {(w, k, label): (1 + said[w, k, label]) / (3 + total[w, k]) for _, w, _ in votes for k in range(3) for label in range(3)}
        for u in posts:
            odds = [prior[k] * math.prod(c[w, k, label] for v, w, label in votes if v == u) for k in range(3)]
            p[u] = [x / sum(odds) for x in odds]
    return p, c


def made_up_votes():
    random = np.random.default_rng(8)
    votes = [(0, w % 9, int(random.integers(3))) for w in range(40)]  # one post with many votes, some by one worker
    for post in range(1, 25):
        for worker in random.choice(9, 4, replace=False):
            votes.append((post, int(worker), post % 3 if random.random() < 0.5 + worker / 20 else int(random.integers(3))))
    return [*votes, (30, 1, 0), (30, 2, 1)]


def test_labels_and_error_rates(spark):
    votes = made_up_votes()
    rows = [{"unit_id": u, "worker_id": w, "airline_sentiment": LABELS[label]} for u, w, label in votes]
    rows += [dict(rows[5], judgment_id=6), {"unit_id": 99, "airline_sentiment": "Negative"}, {"unit_id": 98, "airline_sentiment": None}]
    posts, rates = infer_post_labels(judgments_df(spark, rows))
    p, c = plain_rounds(votes)
    found = {r.unit_id: r for r in posts.collect()}
    assert set(found) == set(p)
    for u, row in found.items():
        assert row.n_judgments == sum(v[0] == u for v in votes)
        assert row.label == LABELS[next(k for k in range(3) if p[u][k] > max(p[u]) - 1e-9)] and row.probability == pytest.approx(max(p[u]))
    stored = {(r.worker_id, LABELS.index(r.true_label), LABELS.index(r.said_label)): r.probability for r in rates.collect()}
    assert stored == pytest.approx(c)


def test_error_rates_are_stored(spark, data_dir, scratch):
    posts = jobs.infer_post_labels(spark, f"{data_dir}/sf0.001", scratch)
    assert posts.columns == ["unit_id", "n_judgments", "label", "probability"] and posts.count() > 0
    rates = spark.read.parquet(f"{scratch}/worker_error_rates")
    sums = rates.groupBy("worker_id", "true_label").sum("probability").collect()
    assert sums and all(row[2] == pytest.approx(1) for row in sums)


def test_no_judgments(spark):
    posts, rates = infer_post_labels(judgments_df(spark, []), rounds=1)
    assert posts.count() == rates.count() == 0


def test_votes_laid_out_by_post_do_not_move_again(spark):
    votes = laid_out(spark.range(1000).selectExpr("id % 50 as post", "id % 3 = 0 as no_post", "id"), "post", "no_post")
    posts = laid_out(votes.groupBy("post", "no_post").count(), "post", "no_post")
    assert votes.count() == 1000 and posts.count() == 100
    joined = votes.join(posts.hint("merge"), ["post", "no_post"]).groupBy("post", "no_post").count()
    above_votes = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
    assert "Join" in above_votes and "Exchange" not in above_votes
    assert joined.count() == 100
    votes.unpersist(), posts.unpersist()
