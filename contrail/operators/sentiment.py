"""Lexicon-and-phrase sentiment classifier, expressed as Spark joins and aggregates.

The scoring rule, where [x] is 1 when x holds and 0 otherwise::

    score = emoji score + sum(first-sense score of each known token)
            - [a negative phrase occurs] + [a positive phrase occurs]
    label = positive if score > 0, negative if score < 0, else neutral

Emoji votes are off by default. Scores are exact decimals, so the sign never depends on
summation order.

Plan: tokens are exploded from each row's cleaned text and looked up in the first-sense
lexicon with a broadcast hash join (the lexicon has a fixed, checked size); the known-token
scores are summed back per row. Exploded tokens of one row stay in one partition, so the
partial aggregate already yields one row per input row and the shuffle moves one narrow row
per text. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import clean_text, contains_any, split_trimmed
from contrail.operators.partitioning import spread_rows
from contrail.schema import SCORE_TYPE, SUM_TYPE

# Stock phrases of the classifier, matched in the cleaned text.
NEGATIVE_PHRASES = (
    "delayed", "delay", "lost luggage", "on hold", "waited too long", "still waiting", "still",
    "waiting", "help", "not happy", "horrible service", "worst experience", "no help", "angry",
    "frustrated", "reevaluate", "long wait", "fail", "seriously doubt", "no response",
    "long enough", "long",
)
POSITIVE_PHRASES = (
    "thank you", "good service", "highly recommend", "best flight", "satisfied", "outstanding",
    "excellent",
)

# Emoji with their polarity, as exact code-point sequences in the raw text.
POSITIVE_EMOJI = ("\u2764\ufe0f", "\u263a\ufe0f", "\U0001f44d")
NEGATIVE_EMOJI = ("\U0001f61e", "\U0001f621", "\U0001f622", "\U0001f62d", "\U0001f629")

# Words the tokenizer splits in two, as the Penn Treebank convention does.
CONTRACTIONS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

# The lexicon is broadcast only up to this many words; a larger one is joined by shuffle.
BROADCAST_LEXICON_MAX_ROWS = 2_000_000


CONTRACTION_PATTERN = "(?:" + "|".join(CONTRACTIONS) + ")"


def tokens_of(clean: Column) -> Column:
    """Array of word tokens of a cleaned text: whitespace split, then contractions split.

    Only texts holding a contraction pay for the per-piece rewrite.
    """
    pieces = split_trimmed(clean)
    expanded = F.flatten(F.transform(pieces, lambda p: _expand(p)))
    return F.when(clean.rlike(CONTRACTION_PATTERN), expanded).otherwise(pieces)


def _expand(piece: Column) -> Column:
    out = F.array(piece)
    for word, (a, b) in CONTRACTIONS.items():
        out = F.when(piece == word, F.array(F.lit(a), F.lit(b))).otherwise(out)
    return out


def tokenize(df: DataFrame, key: str | Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per token of each row's cleaned text: the key columns, ``pos`` from 1, ``word``.

    A row whose cleaned text has no tokens yields no rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = spread_rows(df.select(*keys, text_col))
    return rows.select(*keys, F.posexplode(tokens_of(clean_text(F.col(text_col))))).select(
        *keys, (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"))


def first_sense_lexicon(senses: DataFrame) -> DataFrame:
    """One score per distinct word: positive minus negative score of its first sense."""
    return senses.groupBy("word").agg(
        F.min_by((F.col("pos_score") - F.col("neg_score")).cast(SCORE_TYPE), F.col("sense_order")).alias("score"))


def checked_broadcast(lexicon: DataFrame, max_rows: int = BROADCAST_LEXICON_MAX_ROWS) -> DataFrame:
    """Mark the lexicon for broadcast when its row count is within the bound; else leave it."""
    return F.broadcast(lexicon) if lexicon.count() <= max_rows else lexicon


def token_scores(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Known tokens with their lexicon score; unknown tokens are dropped."""
    return tokens.join(checked_broadcast(lexicon), "word", "inner").select(*tokens.columns, "score")


def lexicon_votes(df: DataFrame, key: str | Sequence[str], lexicon: DataFrame, text_col: str = "text",
                  carry: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Per row: the exact sum and the number of known-token occurrences (0 and 0 when none).

    ``key`` must identify rows uniquely; ``carry`` columns are passed through unchanged. They
    go with every token and are grouped by, which lets Spark aggregate by hash without sorting
    the tokens, so carry short columns only and join long texts back by key.
    ``cleaned`` says the text column already holds cleaned text. Rows without tokens are
    kept by an outer explode, then grouped back by the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = [c for c in carry if c not in keys]
    clean = F.col(text_col) if cleaned else clean_text(F.col(text_col))
    exploded = df.select(*keys, *carry, F.explode_outer(tokens_of(clean)).alias("word"))
    scored = exploded.join(checked_broadcast(lexicon), "word", "left")
    return scored.groupBy(*keys, *carry).agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast(SUM_TYPE).alias("lexicon_score"),
        F.count("score").alias("lexicon_count"))


def phrase_flags(clean: Column, negative: Sequence[str] = NEGATIVE_PHRASES,
                 positive: Sequence[str] = POSITIVE_PHRASES, whole_words: bool = False) -> tuple[Column, Column]:
    """Integer flags: any negative phrase, any positive phrase in the cleaned text."""
    return (contains_any(clean, negative, whole_words).cast("int"),
            contains_any(clean, positive, whole_words).cast("int"))


def phrase_votes(df: DataFrame, key: str, text_col: str = "text", whole_words: bool = False) -> DataFrame:
    """Per row: ``negative_phrase`` and ``positive_phrase`` flags of its cleaned text."""
    neg, pos = phrase_flags(clean_text(F.col(text_col)), whole_words=whole_words)
    return df.select(key, neg.alias("negative_phrase"), pos.alias("positive_phrase"))


def emoji_columns(raw: Column) -> tuple[Column, Column]:
    """(score, count) of the listed emoji present at least once in the raw text."""
    hits = [(F.coalesce(raw.contains(e), F.lit(False)), 1) for e in POSITIVE_EMOJI] + \
           [(F.coalesce(raw.contains(e), F.lit(False)), -1) for e in NEGATIVE_EMOJI]
    score = sum((F.when(h, F.lit(s)).otherwise(F.lit(0)) for h, s in hits[1:]),
                F.when(hits[0][0], F.lit(hits[0][1])).otherwise(F.lit(0)))
    count = sum((h.cast("int") for h, _ in hits[1:]), hits[0][0].cast("int"))
    return score.cast("int"), count.cast("int")


def emoji_votes(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Per row: ``emoji_score`` and ``emoji_count`` of the listed emoji in the raw text."""
    score, count = emoji_columns(F.col(text_col))
    return df.select(key, score.alias("emoji_score"), count.alias("emoji_count"))


def polarity_label(score: Column) -> Column:
    """'positive' above zero, 'negative' below, 'neutral' at zero or when missing."""
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def classify(df: DataFrame, key: str | Sequence[str], lexicon: DataFrame, text_col: str = "text",
             carry: Sequence[str] = (), use_emoji: bool = False, whole_words: bool = False,
             spread: bool = True, negative: Sequence[str] = NEGATIVE_PHRASES,
             positive: Sequence[str] = POSITIVE_PHRASES) -> DataFrame:
    """Label every row: key and carried columns, then ``score``, ``count``, ``sentiment_analysis``.

    ``key`` must be unique per row. Missing or empty text is neutral. ``whole_words`` makes
    the stock phrases match only as whole words. ``spread`` spreads a scan with fewer
    partitions than cores before cleaning; pass False for input that was already shuffled.
    ``negative`` and ``positive`` are the stock phrases.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = [c for c in carry if c not in keys]
    clean = clean_text(F.col("_raw"))
    rows = df.select(*keys, *carry, F.col(text_col).alias("_raw"))
    rows = spread_rows(rows) if spread else rows
    cleaned = rows.select(*keys, *carry, "_raw", clean.alias("_clean"))
    neg, pos = phrase_flags(F.col("_clean"), negative, positive, whole_words)
    emo_score, emo_count = emoji_columns(F.col("_raw")) if use_emoji else (F.lit(0), F.lit(0))
    prepared = cleaned.select(*keys, *carry, "_clean",
                              (pos - neg + emo_score).alias("_extra_score"),
                              (pos + neg + emo_count).alias("_extra_count"))
    votes = lexicon_votes(prepared, keys, lexicon, "_clean", carry=[*carry, "_extra_score", "_extra_count"],
                          cleaned=True)
    score = (F.col("lexicon_score") + F.col("_extra_score")).cast(SUM_TYPE)
    return votes.select(
        *keys, *carry, score.alias("score"),
        (F.col("lexicon_count") + F.col("_extra_count")).cast("long").alias("count"),
        polarity_label(score).alias("sentiment_analysis"))
