"""True labels of posts and typical errors of workers, estimated together from the crowd's labels.

Dawid and Skene's method: given how likely each label is for every post, count what each worker
says about posts of each true label; given these error rates, weigh every worker's labels again.
Nothing but the crowd's own labels is needed.

Posts and workers are both tables, joined with the votes in every round. The votes are laid out once
by post and once by worker, so a round moves only sums, which are combined map-side, and never
gathers the votes of a post or a worker in one row. Probabilities are multiplied as logarithms, since a post can have any number
of votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.stored import cut, discard, laid_out
from contrail.plans.reports import SENTIMENT_LABELS

ROUNDS = 10
TIE = 1e-9  # probabilities closer than this are equal
POST, WORKER = ["post", "no_post"], ["worker", "no_worker"]  # ids, and whether they are missing


def _votes(j: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """How often each worker gives each post each label; copies of a judgment count once."""
    said = F.array_position(F.array(*map(F.lit, labels)), F.col("airline_sentiment")).cast("int") - 1
    judged = j.where(F.col("airline_sentiment").isin(*labels)).select("judgment_id", "unit_id", "worker_id", said.alias("said")).distinct()
    key = lambda id_col, names: [F.coalesce(id_col, F.lit(0)).alias(names[0]), F.col(id_col).isNull().alias(names[1])]
    return judged.groupBy("unit_id", "worker_id", "said").agg(F.count(F.lit(1)).alias("n")).select(*key("unit_id", POST), *key("worker_id", WORKER), "said", "n")


def _error_rates(votes: DataFrame, posts: DataFrame, k: int) -> DataFrame:
    """Per worker, ``rates[true][said]``: how likely the worker says a label of a post with that true label."""
    weighed = votes.join(posts, POST).select(*WORKER, "said", "n", "p")
    weight = lambda true: F.col("n") * F.col("p")[true]
    sums = weighed.groupBy(*WORKER).agg(
        *[F.sum(F.when(F.col("said") == said, weight(true)).otherwise(0.0)).alias(f"s{true}{said}") for true in range(k) for said in range(k)])
    total = lambda true: sum((F.col(f"s{true}{said}") for said in range(k)), F.lit(float(k)))
    rates = F.array(*[F.array(*[(F.col(f"s{true}{said}") + 1) / total(true) for said in range(k)]) for true in range(k)])
    return sums.select(*WORKER, rates.alias("rates"))


def _posteriors(votes: DataFrame, rates: DataFrame, prior: Column, k: int) -> DataFrame:
    """Per post, the probability of each label from the prior and its workers' error rates."""
    judged = votes.join(rates, WORKER)
    logs = [F.sum(F.col("n") * F.log(F.col("rates")[true][F.col("said")])).alias(f"l{true}") for true in range(k)]
    sums = judged.groupBy(*POST).agg(*logs).withColumn("prior", prior)
    logs = F.array(*[F.col(f"l{true}") + F.log(F.col("prior")[true]) for true in range(k)])
    odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return sums.select(*POST, odds.alias("odds")).select(*POST, _normalised(F.col("odds"), k).alias("p"))


def _normalised(odds: Column, k: int) -> Column:
    total = sum((odds[i] for i in range(1, k)), odds[0])
    return F.transform(odds, lambda x: x / total)


def infer_post_labels(j: DataFrame, labels: tuple[str, ...] = SENTIMENT_LABELS, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """The estimated label of every post, and the error rates of every worker.

    Posts have ``unit_id``, ``n_judgments``, ``label`` (ties to the smallest) and ``probability``;
    error rates ``worker_id``, ``true_label``, ``said_label`` and ``probability``. A judgment counts
    if its label is exactly one of ``labels``. A missing post or worker id is one of its own.
    """
    labels, k = tuple(sorted(labels)), len(labels)
    votes = cut(_votes(j, labels))
    counts = [F.sum(F.when(F.col("said") == i, F.col("n")).otherwise(0)).cast("double") for i in range(k)]
    by_post, by_worker = laid_out(votes, *POST), laid_out(votes, *WORKER)
    posts = laid_out(by_post.groupBy(*POST).agg(F.array(*counts).alias("odds")).select(*POST, _normalised(F.col("odds"), k).alias("p")), *POST)
    rates = None
    for _ in range(rounds):
        prior = F.array(*[F.lit(share).cast("double") for share in posts.agg(*[F.avg(F.col("p")[i]) for i in range(k)]).first()])
        new_rates = cut(_error_rates(by_post, posts, k))
        posts.unpersist()
        discard(*([rates] if rates is not None else []))
        posts, rates = laid_out(_posteriors(by_worker, new_rates, prior, k), *POST), new_rates
    sizes = by_post.groupBy(*POST).agg(F.sum("n").cast("long").alias("n_judgments"))
    found = cut(sizes.join(posts, POST))
    for table in (by_post, by_worker, posts):
        table.unpersist()
    discard(votes)
    best = F.array_position(F.transform("p", lambda x: x > F.array_max("p") - TIE), True).cast("int")
    given = lambda names: F.when(~F.col(names[1]), F.col(names[0]))
    found = found.withColumn("best", best).select(given(POST).alias("unit_id"), "n_judgments", F.element_at(F.array(*map(F.lit, labels)), F.col("best")).alias("label"), F.element_at("p", F.col("best")).alias("probability"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(true).alias("true_label"), F.lit(said).alias("said_label"), F.col("rates")[a][b].alias("probability"))
        for a, true in enumerate(labels) for b, said in enumerate(labels)]))
    return found, rates.select(given(WORKER).alias("worker_id"), cells.alias("c")).select("worker_id", "c.*")
