"""Shorten the classifier's lists of stock phrases as far as its accuracy on gold posts allows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import clean_text
from contrail.operators.partitioning import spread_rows
from contrail.operators.sentiment import NEGATIVE_PHRASES, POSITIVE_PHRASES, first_sense_lexicon, lexicon_votes, polarity_label
from contrail.operators.stored import cut
from contrail.plans.scoring import extract_gold_posts


@dataclass(frozen=True)
class Step:
    """A phrase removed from its list, and the right labels after that; the first step removes none."""

    step: int
    phrase: str | None
    list: str | None
    n_correct: int
    n_correct_stored: int


def _mask(clean: Column, phrases: Sequence[str]) -> Column:
    """The phrases that occur in a text, as the bits of a number."""
    return sum((F.when(clean.contains(phrase), 1 << i).otherwise(0).cast("long") for i, phrase in enumerate(phrases)), F.lit(0).cast("long"))


def _patterns(posts: DataFrame, key: str, senses: DataFrame, negative: Sequence[str], positive: Sequence[str]) -> DataFrame:
    """Posts counted by the phrases they hold and by which votes of the phrases would label them right."""
    clean, gold = F.col("clean"), F.col("airline_sentiment_gold")
    cleaned = spread_rows(posts.select(key, gold, "text")).select(key, gold, clean_text(F.col("text")).alias("clean"))
    marked = cleaned.select(key, gold, clean, _mask(clean, negative).alias("negative"), _mask(clean, positive).alias("positive"))
    scored = lexicon_votes(marked, key, first_sense_lexicon(senses), "clean", carry=["airline_sentiment_gold", "negative", "positive"], cleaned=True)
    right = [F.coalesce(polarity_label(F.col("lexicon_score") + vote) == gold, F.lit(False)).alias(name)
             for vote, name in ((-1, "right_below"), (0, "right_as_is"), (1, "right_above"))]
    return scored.select("negative", "positive", *right).groupBy("negative", "positive", "right_below", "right_as_is", "right_above").agg(F.count(F.lit(1)).alias("n"))


def _correct(patterns: DataFrame, trials: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each trial, given by the bits of its phrases: the gold posts and the stored posts labelled right.

    The trials are data in one small array, so Spark compiles the same code for every step.
    """
    tried = F.array(*[F.struct(F.lit(i).alias("trial"), F.lit(negative).cast("long").alias("against"), F.lit(positive).cast("long").alias("in_favour"))
                      for i, (negative, positive) in enumerate(trials)])
    against = F.col("negative").bitwiseAND(F.col("against")) != 0
    in_favour = F.col("positive").bitwiseAND(F.col("in_favour")) != 0
    right = F.when(against & ~in_favour, F.col("right_below")).when(in_favour & ~against, F.col("right_above")).otherwise(F.col("right_as_is"))
    correct = lambda of: F.coalesce(F.sum(F.when(right & (F.col("of") == of), F.col("n"))), F.lit(0)).alias(of)
    rows = patterns.select("*", F.inline(tried)).groupBy("trial").agg(correct("gold"), correct("stored")).collect()
    counts = {row.trial: (row.gold, row.stored) for row in rows}
    return [counts.get(i, (0, 0)) for i in range(len(trials))]


def tune_phrase_lists(gold: DataFrame, senses: DataFrame, j: DataFrame, negative: Sequence[str] = NEGATIVE_PHRASES,
                      positive: Sequence[str] = POSITIVE_PHRASES) -> list[Step]:
    """Remove stock phrases one by one, always the one without which most gold posts are labelled right.

    It ends when every removal would cost a right label. Ties go to the smallest phrase. The gold posts
    among the stored judgments are counted beside, as posts that had no say in the choice.

    The texts are read once: posts are counted by the phrases they hold, and each step tries all
    removals in one aggregate over these counts. A list may hold up to 63 phrases.
    """
    posts = extract_gold_posts(j).withColumn("key", F.struct("unit_id", F.sha2("text", 256), "airline_sentiment_gold"))
    chosen_by = _patterns(gold, "row_id", senses, negative, positive).withColumn("of", F.lit("gold"))
    patterns = cut(chosen_by.unionByName(_patterns(posts, "key", senses, negative, positive).withColumn("of", F.lit("stored"))))
    bits = {("negative", phrase): 1 << i for i, phrase in enumerate(negative)} | {("positive", phrase): 1 << i for i, phrase in enumerate(positive)}
    masks = lambda kept: tuple(sum(bits[entry] for entry in kept if entry[0] == name) for name in ("negative", "positive"))
    left = sorted(bits, key=lambda entry: (entry[1], entry[0]))
    steps = [Step(0, None, None, *_correct(patterns, [masks(left)])[0])]
    while left:
        trials = [[entry for entry in left if entry != removed] for removed in left]
        counts = _correct(patterns, [masks(kept) for kept in trials])
        best = max(range(len(left)), key=lambda i: counts[i][0])  # the first of equals
        if counts[best][0] < steps[-1].n_correct:
            break
        name, phrase = left[best]
        steps.append(Step(len(steps), phrase, name, *counts[best]))
        left = trials[best]
    return steps


def remaining_phrases(steps: Sequence[Step], negative: Sequence[str] = NEGATIVE_PHRASES, positive: Sequence[str] = POSITIVE_PHRASES) -> list[tuple[str, str]]:
    """The (list, phrase) pairs that no step has removed."""
    removed = {(step.list, step.phrase) for step in steps}
    return [entry for entry in [*(("negative", p) for p in negative), *(("positive", p) for p in positive)] if entry not in removed]
