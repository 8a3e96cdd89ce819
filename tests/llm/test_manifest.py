"""Merkle manifests against a plain tree in Python, with odd rows and trees of several layers."""

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm import merkle

FIELDS = ("doc_id", "lang", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """Root of a list of digests, and the siblings of each from bottom to top."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for proof, place in zip(proofs, places):
            proof += digests[place ^ 1 : (place ^ 1) + 1]
        digests = [sha("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        places = [place // 2 for place in places]
    return digests[0], proofs


def expected(rows):
    spell = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves, found = {}, {}
    for row in rows:
        leaves.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(spell, row)))))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, _, leaf in sorted(leaves[lang])]) for lang in order]
    root, tops = tree([top for top, _ in trees])
    for lang, (subroot, proofs), top in zip(order, trees, tops):
        for (_, number, leaf), proof in zip(sorted(leaves[lang]), proofs):
            found.setdefault((number, leaf), []).append((subroot, root, "".join(proof + top)))
    return found


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_is_that_of_a_plain_tree(spark, height):
    langs = ["en"] * 9 + ["de", None, "", "zu"]
    rows = [(i, langs[i % 13], None if i % 5 == 0 else "é" * i) for i in range(61)]
    rows += [(70, "one", ""), (3, langs[3], "again"), (None, "en", "no id"), (71, "en", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    found = merkle.merkle_manifest(docs.withColumn("pos", F.lit(1)), merkle.record_digest(*FIELDS), carry={"other": merkle.record_digest("text")}, height=height)
    found = found.withColumn("hashes", merkle.sibling_digests(F.col("proof"))).withColumn("folded", merkle.folded_root("leaf", "proof"))
    found = found.withColumn("forged", merkle.folded_root("other", "proof")).collect()
    assert {(r.doc_id or 0, r.leaf): [(r.subroot, r.root, r.hashes)] for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root != r.forged for r in found)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    only = merkle.merkle_manifest(docs, merkle.record_digest(*FIELDS)).first()
    assert only.leaf == only.subroot == only.root and only.proof == ""
    assert merkle.merkle_manifest(docs.where("doc_id > 1"), merkle.record_digest(*FIELDS)).count() == 0


def test_equal_rows_have_places_of_their_own(spark):
    docs = spark.createDataFrame([(1, "en", "a")] * 5, "doc_id long, lang string, text string")
    found = merkle.merkle_manifest(docs, merkle.record_digest(*FIELDS)).withColumn("folded", merkle.folded_root("leaf", "proof")).collect()
    assert len({r.proof for r in found}) == 5 and all(r.folded == r.root for r in found)
