"""Text preparation and vocabulary reports over the stored judgment texts.

Cleaning and tokenising are column expressions and a generator; lexicon lookups are
broadcast hash joins against the first-sense lexicon, whose size is checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import clean_text
from contrail.operators.partitioning import spread_rows
from contrail.operators.sentiment import checked_broadcast, first_sense_lexicon, tokenize, tokens_of
from contrail.operators.stored import cut


def clean_texts(j: DataFrame) -> DataFrame:
    """One row per judgment row: its id and the cleaned text."""
    return spread_rows(j.select("judgment_id", "text")).select(
        "judgment_id", clean_text(F.col("text")).alias("text_clean"))


def tokenize_texts(j: DataFrame) -> DataFrame:
    """One row per token of every judgment's cleaned text: id, position from 1, word."""
    return tokenize(j, "judgment_id")


def lexicon_of(senses: DataFrame) -> DataFrame:
    """The first-sense lexicon: one exact score per distinct word."""
    return first_sense_lexicon(senses)


def token_scores(j: DataFrame, senses: DataFrame) -> DataFrame:
    """Every known token occurrence with its first-sense score; unknown tokens yield nothing."""
    lexicon = checked_broadcast(first_sense_lexicon(senses))
    return tokenize_texts(j).join(lexicon, "word", "inner").select("judgment_id", "pos", "word", "score")


def token_frequencies(j: DataFrame, senses: DataFrame) -> DataFrame:
    """Vocabulary: occurrences of each token, judgments holding it, and whether the lexicon knows it.

    Workers judge the same posts, so each text is cut into words once, weighted by its rows and judgments.
    Only judgments that come with several texts need their words compared one by one.
    """
    copies = j.select("judgment_id", "text").repartition("judgment_id").groupBy("judgment_id", "text").agg(F.count(F.lit(1)).alias("n"))
    texts = F.count(F.lit(1)).over(Window.partitionBy("judgment_id"))
    copies = cut(copies.withColumn("varies", F.col("judgment_id").isNotNull() & (texts > 1)))
    of_text = copies.where("not varies").groupBy("text").agg(F.sum("n").alias("n"), F.count("judgment_id").alias("judged"))
    words = of_text.select("n", "judged", tokens_of(clean_text(F.col("text"))).alias("words"))
    cell = lambda word, n, judged: F.struct(word.alias("word"), n.alias("occurrences"), judged.alias("n_judgments"))
    none = F.lit(0).cast("long")
    cells = F.concat(F.transform("words", lambda w: cell(w, F.col("n"), none)), F.transform(F.array_distinct("words"), lambda w: cell(w, none, F.col("judged"))))
    varied = copies.where("varies").select("judgment_id", "n", F.explode(tokens_of(clean_text(F.col("text")))).alias("word"))
    varied = varied.groupBy("word").agg(F.sum("n").alias("occurrences"), F.countDistinct("judgment_id").alias("n_judgments"))
    vocab = words.select(F.explode(cells).alias("c")).select("c.*").union(varied).groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("n_judgments").alias("n_judgments"))
    known = checked_broadcast(first_sense_lexicon(senses).select("word", F.lit(True).alias("_known")))
    return vocab.join(known, "word", "left").select(
        "word", "occurrences", "n_judgments", F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def lexicon_coverage(j: DataFrame, senses: DataFrame) -> DataFrame:
    """Share of all token occurrences that the lexicon knows; null when there are no tokens."""
    known = checked_broadcast(first_sense_lexicon(senses).select("word", F.lit(1).alias("_known")))
    tokens = tokenize_texts(j).join(known, "word", "left")
    return tokens.agg(F.count(F.lit(1)).alias("n_tokens"), F.count("_known").alias("n_known")).select(
        "n_tokens", "n_known",
        F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")).cast("double").alias("coverage"))
