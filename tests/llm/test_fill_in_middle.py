"""Fill-in-the-middle texts against a plain version over Python strings, with odd and long texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "é\n漢字\n\U0001f600 end", "\n\n\nx", "a <P> b\nc", "<S", "M>\n<\n", "ünï " * 50 + "\n", "\r\n \x85\n"] * 9
UNITS = {"line": r"[^\n]*\n|[^\n]+", "char": r"(?s)."}


def plain_version(key, text, unit, seed=7, percent=100, suffix_first=50):
    text, digest = text or "", hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(UNITS[unit], text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text


@pytest.mark.parametrize("options", [{"unit": "line"}, {"unit": "char"}, {"unit": "line", "percent": 40, "percent_suffix_first": 90, "seed": 1}])
def test_texts_are_cut_and_restored(spark, options):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, output int")
    found = fim.fill_in_middle(docs, **options)
    found = found.withColumn("restored", fim.restored_text(F.col("form"), F.col("output"))).collect()
    options = {"suffix_first" if name == "percent_suffix_first" else name: value for name, value in options.items()}
    assert {row[0]: tuple(row)[1:] for row in found} == {i: plain_version(i, text, **options) for i, text in enumerate(TEXTS)}


def test_places_convert_both_ways():
    text = "aé漢b\U0001f600\U0001f600cñ"
    index = fim.Exceptions.of(np.frombuffer(text.encode(), np.uint8))
    at = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert [index.to_bytes(i) for i in range(len(at))] == at and [index.to_chars(byte) for byte in at] == list(range(len(at)))


def test_one_very_long_text_null_ids_and_no_rows(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é line\n"), 6_000_000).alias("text"))
    docs = docs.union(spark.createDataFrame([(None, "a\nb")], "doc_id long, text string"))
    rows = fim.fill_in_middle(docs).withColumn("whole", F.length(fim.restored_text(F.col("form"), F.col("output")))).drop("output").collect()
    assert {(row.doc_id, row.n, row.whole) for row in rows} == {(0, 6_000_000, 42_000_000), (None, 2, 3)}
    assert fim.fill_in_middle(docs.where("text = ''")).count() == 0
