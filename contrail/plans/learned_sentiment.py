"""A text classifier learned from the crowd's labels: naive Bayes over words and word pairs.

Training is counting. Copies of a judgment count once, equal texts are merged before they are
cut into words, and a text adds to each label the share of its judgments that give it, so that a
post judged ten thousand times teaches no more than one judged five times. The model is an
ordinary table with the log-probability of every term under each label, which is stored, loaded
and joined like any other, however large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import clean_text
from contrail.operators.sentiment import checked_broadcast, tokens_of
from contrail.plans.reports import SENTIMENT_LABELS
from contrail.plans.scoring import classify_sentiment

SMOOTHING = 0.5  # added to the weight of every term under every label
LEAST_TEXTS = 2  # texts that must hold a term for it to be learned


def terms_of(text: Column) -> Column:
    """The distinct words of a text and its pairs of neighbouring words."""
    words = tokens_of(clean_text(text))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def labelled_texts(j: DataFrame, without: DataFrame) -> DataFrame:
    """Distinct judged texts with the share of their judgments for each label, leaving out those of ``without``."""
    label = F.col("airline_sentiment")
    judged = j.where(label.isin(*SENTIMENT_LABELS) & F.col("text").isNotNull()).select("judgment_id", "text", "airline_sentiment")
    judged = judged.repartition("judgment_id").distinct()  # copies are rare, so no task should first hold a whole file split
    counts = judged.groupBy("text").agg(*[F.count(F.when(label == name, 1)).alias(name) for name in SENTIMENT_LABELS])
    total = sum((F.col(name) for name in SENTIMENT_LABELS[1:]), F.col(SENTIMENT_LABELS[0]))
    return counts.join(without.select("text").distinct(), "text", "left_anti").select("text", *[(F.col(name) / total).alias(name) for name in SENTIMENT_LABELS])


def train(texts: DataFrame) -> DataFrame:
    """The model: ``term`` and its log-probability under each label; the row without a term holds the labels' own."""
    sums = [F.sum(name).alias(name) for name in SENTIMENT_LABELS]
    terms = texts.select(F.explode(terms_of(F.col("text"))).alias("term"), *SENTIMENT_LABELS)
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *sums).where(F.col("n") >= LEAST_TEXTS)
    # A text either holds a term or not, so a term's weight is compared with the number of texts.
    totals = texts.agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in SENTIMENT_LABELS]).first()
    every = sum(totals)
    prior = [(F.lit(totals[name]) + SMOOTHING) / (every + SMOOTHING * len(SENTIMENT_LABELS)) for name in SENTIMENT_LABELS]
    given = [(F.col(name) + SMOOTHING) / (totals[name] + 2 * SMOOTHING) for name in SENTIMENT_LABELS]
    own = texts.sparkSession.range(1).select(F.lit(None).cast("string").alias("term"), *[F.log(p).alias(name) for p, name in zip(prior, SENTIMENT_LABELS)])
    return counts.select("term", *[F.log(p).alias(name) for p, name in zip(given, SENTIMENT_LABELS)]).union(own)


def label_texts(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Each distinct text with its ``learned_label``; ties go to the smallest label.

    Unknown terms say nothing, so an empty text gets the commonest label.
    """
    prior = model.where(F.col("term").isNull()).first()
    known = checked_broadcast(model.where(F.col("term").isNotNull()))
    text = texts.select("text").distinct()
    terms = text.select("text", F.explode_outer(terms_of(F.col("text"))).alias("term")).join(known, "term", "left")
    sums = terms.groupBy("text").agg(*[(F.coalesce(F.sum(name), F.lit(0.0)) + prior[name]).alias(name) for name in SENTIMENT_LABELS])
    # sums of doubles depend on their order, so they are compared to nine places
    best = F.least(*[F.struct((-F.round(name, 9)).alias("score"), F.lit(name).alias("label")) for name in SENTIMENT_LABELS])
    return sums.select("text", best["label"].alias("learned_label"))


def compare_with_lexicon(gold: DataFrame, senses: DataFrame, model: DataFrame) -> DataFrame:
    """Per gold post: ``row_id``, ``airline_sentiment_gold``, ``lexicon_label`` and ``learned_label``."""
    lexicon = classify_sentiment(gold, senses).select("row_id", F.col("sentiment_analysis").alias("lexicon_label"))
    posts = gold.select("row_id", "airline_sentiment_gold", F.coalesce("text", F.lit("")).alias("text"))
    return posts.join(label_texts(posts, model), "text").join(lexicon, "row_id").select("row_id", "airline_sentiment_gold", "lexicon_label", "learned_label")
