"""One record per post, gathered from the judgments of the crowd."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a post's judgments vote on; 'all' has one vote each and counts them.
FACTS = ("all", "airline", "text", "airline_sentiment_gold", "label", "negativereason")


def _votes() -> Column:
    """One (fact, value) for every fact that a group of equal judgments speaks of."""
    filled = lambda name: F.nullif(F.col(name), F.lit(""))
    reason = F.when(F.col("airline_sentiment") == "negative", F.col("negativereason"))
    values = dict(zip(FACTS, (F.lit(""), filled("airline"), filled("text"), filled("airline_sentiment_gold"), F.col("airline_sentiment"), reason)))
    votes = F.array(*[F.struct(F.lit(fact).alias("fact"), value.alias("value")) for fact, value in values.items()])
    return F.filter(votes, lambda vote: vote["value"].isNotNull())


def build_post_table(j: DataFrame) -> DataFrame:
    """Per post: its commonest airline, text, gold label, label and reason, and when it was judged.

    Copies of a judgment count once. A missing value has no vote, nor has an empty airline, text or
    gold label; ties go to the smallest value. ``negativereason`` is set only for posts whose label is
    'negative', by the judgments that say so. Shares are those of the winner among all votes.

    Equal judgments of a post are counted first, and the votes on all facts then go through the same
    two aggregates, so there are no joins and no task gathers a hot post.
    """
    columns = ["unit_id", "airline", "text", "airline_sentiment_gold", "airline_sentiment", "negativereason"]
    judged = j.select("judgment_id", "created_at", *columns).distinct()
    alike = judged.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    votes = alike.select("unit_id", "n", "first", "last", F.inline(_votes()))
    counts = votes.groupBy("unit_id", "fact", "value").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    of = lambda fact, value: F.when(F.col("fact") == fact, value)
    best = [F.min(of(fact, F.struct((-F.col("n")).alias("less"), "value"))).alias(f"_{fact}") for fact in FACTS]
    totals = [F.sum(of(fact, F.col("n"))).alias(f"_n_{fact}") for fact in ("label", "negativereason")]
    posts = counts.groupBy("unit_id").agg(F.min("first").alias("first_judged"), F.max("last").alias("last_judged"), *best, *totals)
    value = lambda fact: F.col(f"_{fact}.value")
    share = lambda fact: (-F.col(f"_{fact}.less") / F.col(f"_n_{fact}")).cast("double")
    negative = value("label") == "negative"
    return posts.select(
        "unit_id", value("airline").alias("airline"), value("text").alias("text"), (-F.col("_all.less")).alias("n_judgments"),
        "first_judged", "last_judged", value("label").alias("label"), share("label").alias("label_share"),
        F.when(negative, value("negativereason")).alias("negativereason"), F.when(negative, share("negativereason")).alias("reason_share"),
        value("airline_sentiment_gold").alias("airline_sentiment_gold"))
