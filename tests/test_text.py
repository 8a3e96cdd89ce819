"""Text cleaning and tokenising against a plain-Python version of the same rules."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.text import WHITESPACE_CHARS, clean_text, mentions_any
from contrail.operators.sentiment import CONTRACTIONS, tokenize
from helpers import rows_of

WS = re.escape(WHITESPACE_CHARS)


def py_clean(text):
    text = "" if text is None else text
    text = re.sub(f"https?://[^{WS}]+", "", text)
    text = "".join(c for c in text if unicodedata.category(c)[0] in "LN" or c == "_" or c in WHITESPACE_CHARS)
    return text.strip(WHITESPACE_CHARS).lower()


def py_tokens(text):
    out = []
    for piece in re.split(f"[{WS}]+", py_clean(text)):
        if piece:
            out.extend(CONTRACTIONS.get(piece, (piece,)))
    return out


# Made-up texts for the edge cases of the rules.
ODD_TEXTS = [
    None, "", "   ", "\t\n", "Flight DELAYED again!", "on-hold Café", "thank - you", "İstanbul",
    "ΣΟΦΊΑ ΚΑΛΗΜΈΡΑ", "a b c　", "\u0085edge\u001c", "x https://t.example/abc y http:// z",
    "HTTP://upper.example stays", "❤️ ☺️ 👍 😡", "é combining", "snake_case ok_", "cannot gonna wannabe",
    "١٢٣ arabic digits ½", "tab\tinside  double", "CANNOT Gimme",
]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.01/judgments.parquet").select("text").distinct().collect()]
    docs = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    return rows + docs + ODD_TEXTS


def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    got = dict(rows_of(df.select("i", clean_text(F.col("text")))))
    wrong = [(texts[i], got[i], py_clean(texts[i])) for i in got if got[i] != py_clean(texts[i])]
    assert not wrong[:3]


def test_clean_text_examples(spark):
    df = spark.createDataFrame([(t,) for t in ["on-hold Café", "thank - you", "❤️", "İ"]], "text string")
    assert [r[0] for r in rows_of(df.select(clean_text(F.col("text"))))] == ["onhold café", "thank  you", "", "i̇"]


def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    got = {}
    for i, pos, word in rows_of(tokenize(df, "i")):
        got.setdefault(i, []).append((pos, word))
    for i, t in enumerate(texts):
        expected = py_tokens(t)
        assert [w for _, w in sorted(got.get(i, []))] == expected, t
        assert [p for p, _ in sorted(got.get(i, []))] == list(range(1, len(expected) + 1))


def test_contractions_split_only_whole_pieces(spark):
    df = spark.createDataFrame([(1, "cannot gonna wannabe lemme")], "i long, text string")
    assert [r[2] for r in rows_of(tokenize(df, "i").orderBy("pos"))] == ["can", "not", "gon", "na", "wannabe", "lem", "me"]


def test_keywords_substring_and_whole_word(spark):
    rows = [("Flight DELAYED!",), ("free chocolate",), ("cancelled",), ("on hold",), ("upheld",), (None,),
            ("late,",)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("text", T.StringType())]))
    sub = [r[0] for r in rows_of(df.select(mentions_any(F.col("text"))))]
    whole = [r[0] for r in rows_of(df.select(mentions_any(F.col("text"), whole_words=True)))]
    assert sub == [True, True, False, False, True, False, True]
    assert whole == [True, False, False, False, False, False, True]


def test_keyword_fast_path_agrees_with_unicode_case_insensitive_regex(spark, data_dir):
    from contrail.functions.text import DELAY_KEYWORDS, keyword_pattern

    # Made-up texts: ASCII in every case, letters that match ASCII ones only ignoring case the
    # Unicode way (dotted and dotless i, long s, Kelvin sign), emoji, and a Turkish capital I.
    odd = ["WAITING", "waıting", "WAİTING", "poſtponed", "KLATE", "Läte", "late\U0001f621",
           "\U0001f621 held", "hÉld", "HELD", "", "dеlay", "DeLaY", "reſcheduled"]
    made = spark.createDataFrame([(t,) for t in odd], "text string")
    stored = spark.read.parquet(f"{data_dir}/sf0.01/judgments.parquet").select("text")
    df = made.unionByName(stored)
    slow = F.coalesce(F.col("text").rlike(keyword_pattern(DELAY_KEYWORDS)), F.lit(False))
    differ = df.where(mentions_any(F.col("text")) != slow)
    assert differ.count() == 0
    assert [r[0] for r in rows_of(made.select(mentions_any(F.col("text"))))] == [
        True, True, True, True, True, False, True, True, False, True, False, False, True, True]
