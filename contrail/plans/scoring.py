"""Scoring: label texts with the lexicon classifier and measure it against gold labels.

The results table holds one row per gold post: ``row_id``, ``text``, ``sentiment_analysis``,
``airline_sentiment_gold`` and ``accuracy_score`` (1 when the label equals the gold label
exactly, else 0; a missing gold label is wrong and stays in the denominator).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.numeric import ceil_div, match_flag, percent_half_even
from contrail.operators.relational import paginate
from contrail.operators.sentiment import (
    classify,
    emoji_votes,
    first_sense_lexicon,
    lexicon_votes,
    phrase_votes,
)
from contrail.operators.stored import cut
from contrail.schema import GOLD_TWEETS, SENTIMENT_RESULTS
from contrail.sources.tables import read_export_files, read_table, replace_table, with_row_key
from contrail.sources.uploads import parse_uploads, read_records

log = logging.getLogger(__name__)

CROWD_LABELS = ("negative", "neutral", "positive")


def classify_sentiment(gold: DataFrame, senses: DataFrame, use_emoji: bool = False) -> DataFrame:
    """Per gold post: ``row_id``, exact ``score``, ``count`` and the label (emoji off by default)."""
    return classify(gold, "row_id", first_sense_lexicon(senses), use_emoji=use_emoji).select(
        "row_id", "score", "count", "sentiment_analysis")


def classify_with_emoji(gold: DataFrame, senses: DataFrame) -> DataFrame:
    """Labels with emoji votes on, as the scoring rule intends."""
    return classify_sentiment(gold, senses, use_emoji=True)


def gold_emoji_votes(gold: DataFrame) -> DataFrame:
    """Per gold post: score and count of the listed emoji in its raw text."""
    return emoji_votes(gold, "row_id")


def gold_lexicon_votes(gold: DataFrame, senses: DataFrame) -> DataFrame:
    """Per gold post: exact sum and count of first-sense scores of its known tokens."""
    return lexicon_votes(gold, "row_id", first_sense_lexicon(senses)).select(
        "row_id", "lexicon_score", "lexicon_count")


def gold_phrase_votes(gold: DataFrame, whole_words: bool = False) -> DataFrame:
    """Per gold post: negative and positive stock-phrase flags of its cleaned text."""
    return phrase_votes(gold, "row_id", whole_words=whole_words)


def score_results(gold: DataFrame, senses: DataFrame) -> DataFrame:
    """The results rows for the gold posts, lazily: label and correctness of each post."""
    labelled = classify(gold, "row_id", first_sense_lexicon(senses),
                        carry=["airline_sentiment_gold"])
    return labelled.join(gold.select("row_id", "text"), "row_id").select(
        "row_id", "text", "sentiment_analysis", "airline_sentiment_gold",
        match_flag(F.col("sentiment_analysis"), F.col("airline_sentiment_gold")).alias("accuracy_score"))


@dataclass
class ScoreReport:
    """What a scoring run stored and how well it did."""

    target: str
    n_rows: int
    n_correct: int

    @property
    def fraction_correct(self) -> float | None:
        return self.n_correct / self.n_rows if self.n_rows else None


def score_and_store(gold: DataFrame, senses: DataFrame, target: str) -> ScoreReport:
    """Label every gold post, mark it right or wrong, and replace the results table at ``target``.

    Returns the overall fraction correct, computed from the stored rows.
    """
    replace_table(score_results(gold, senses), target)
    stored = read_stored_results(gold.sparkSession, target)
    row = stored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("accuracy_score"), F.lit(0)).alias("c")).first()
    return ScoreReport(target, int(row["n"]), int(row["c"]))


def score_gold_csv(spark: SparkSession, path: str, senses: DataFrame, target: str) -> ScoreReport:
    """Score a gold-labelled CSV (a file or a folder of files) and replace the results table at ``target``.

    The files need the columns ``row_id``, ``text`` and ``airline_sentiment_gold``, in any order, and
    are read by the rules of the raw exports.
    """
    columns = [field for field in GOLD_TWEETS if field.name != "airline"]
    gold = cut(read_records(parse_uploads(read_export_files(spark, path, "*.csv")), columns))
    log.info("read %d rows of %d columns from %s", gold.count(), len(columns), path)
    return score_and_store(gold, senses, target)


def read_stored_results(spark, target: str) -> DataFrame:
    """Scan a stored results table with its declared schema."""
    return read_table(spark, target, SENTIMENT_RESULTS)


def overall_accuracy(results: DataFrame) -> DataFrame:
    """Percentage correct, half to even at 2 places; 0 for an empty table."""
    return results.agg(percent_half_even(F.coalesce(F.sum("accuracy_score"), F.lit(0)),
                                         F.count(F.lit(1))).alias("overall_accuracy"))


def result_page_count(results: DataFrame, per_page: int = 20) -> DataFrame:
    """Number of results and of pages of ``per_page`` rows."""
    n = F.count(F.lit(1))
    return results.agg(n.alias("total_count")).select("total_count", ceil_div(F.col("total_count"), per_page)
                                                        .alias("total_pages"))


def result_page(results: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of results in ``row_id`` order, with the correctness flag recomputed."""
    rows = paginate(results, [F.col("row_id").asc()], page, per_page)
    return rows.select(
        "row_id", F.col("text").alias("tweet_text"), F.col("sentiment_analysis").alias("predicted_sentiment"),
        F.col("airline_sentiment_gold").alias("actual_sentiment"),
        match_flag(F.col("sentiment_analysis"), F.col("airline_sentiment_gold")).alias("correct"))


def results_page_view(results: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """A page of results with the row and page totals and the overall accuracy on every row.

    The totals are scalar subqueries over the whole results table.
    """
    counts = result_page_count(results, per_page)
    accuracy = overall_accuracy(results)
    rows = result_page(results, page, per_page)
    return rows.select(
        "*", counts.select("total_count").scalar().alias("total_count"),
        counts.select("total_pages").scalar().alias("total_pages"),
        accuracy.scalar().alias("overall_accuracy")).orderBy("row_id")


def classifier_confusion(results: DataFrame) -> DataFrame:
    """Rows per (gold label as stored, predicted label)."""
    return (results.groupBy("airline_sentiment_gold", "sentiment_analysis")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("airline_sentiment_gold").asc_nulls_last(), "sentiment_analysis"))


def accuracy_by_airline(results: DataFrame, gold: DataFrame) -> DataFrame:
    """Accuracy per airline of the gold post, half to even at 2 places; a missing airline is a group."""
    joined = results.select("row_id", "accuracy_score").join(gold.select("row_id", "airline"), "row_id", "left")
    return (joined.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("accuracy_score"), F.lit(0)).cast("long")
                 .alias("n_correct"))
            .select("airline", "n_rows", "n_correct",
                    percent_half_even(F.col("n_correct"), F.col("n_rows")).alias("accuracy"))
            .orderBy(F.col("airline").asc_nulls_last()))


# --- classification of the stored judgments ----------------------------------------------

def classify_judgments(j: DataFrame, senses: DataFrame) -> DataFrame:
    """Label every judgment's text, next to the worker's own label; one row per stored row.

    ``j`` must be a scan of stored files: each row is keyed by its file and position, so
    copies of a row keep their own output row.
    """
    keyed = with_row_key(j)
    labelled = classify(keyed, "_row_key", first_sense_lexicon(senses), carry=["judgment_id", "airline_sentiment"])
    return labelled.select("judgment_id", "airline_sentiment", "sentiment_analysis")


def classifier_crowd_agreement_by_airline(j: DataFrame, senses: DataFrame) -> DataFrame:
    """How often the classifier agrees with the workers' labels, per airline."""
    keyed = with_row_key(j.where(F.col("airline_sentiment").isin(*CROWD_LABELS)))
    labelled = classify(keyed, "_row_key", first_sense_lexicon(senses), carry=["airline", "airline_sentiment"])
    return (labelled.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("n_labelled"),
                 F.count(F.when(F.col("sentiment_analysis") == F.col("airline_sentiment"), F.lit(1))).alias("n_agree"))
            .select("airline", "n_labelled", "n_agree",
                    (F.col("n_agree") / F.col("n_labelled")).cast("double").alias("agreement"))
            .orderBy(F.col("airline").asc_nulls_last()))


def extract_gold_posts(j: DataFrame) -> DataFrame:
    """Distinct (unit_id, text, gold label) of gold posts that have a gold label."""
    return (j.where((F.col("_golden") == F.lit(True)) & F.col("airline_sentiment_gold").isNotNull())
            .select("unit_id", "text", "airline_sentiment_gold").distinct())


def gold_post_accuracy(j: DataFrame, senses: DataFrame) -> DataFrame:
    """Classifier accuracy on the gold posts of the stored judgments."""
    posts = extract_gold_posts(j).withColumn("_k", F.struct("unit_id", F.sha2("text", 256), "airline_sentiment_gold"))
    labelled = classify(posts, "_k", first_sense_lexicon(senses), carry=["airline_sentiment_gold"], spread=False)
    return labelled.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("sentiment_analysis") == F.col("airline_sentiment_gold"), F.lit(1))).alias("n_correct"),
    ).select("n_posts", "n_correct", percent_half_even(F.col("n_correct"), F.col("n_posts")).alias("accuracy"))
