"""From raw documents to token ids: language, duplicates, source mixture and encoding.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last adds their token ids. :func:`run` stores every stage's result in the shared
checkpoint folder, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, byte_convnet, exact_dedup, mixing, near_dedup, queries
from contrail.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter, and fill in missing languages.

    The languages are learned from the labelled documents; without any, they stay missing.
    """
    network = byte_convnet.learn_languages(docs, "text", "lang", "doc_id")
    docs = docs.where(byte_convnet.has_letter("text"))
    if network is None:
        return docs
    named = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}
    judged = byte_convnet.predict_languages(docs.withColumnsRenamed(named), network, named["text"])
    return judged.withColumn(named["lang"], F.coalesce(named["lang"], "lang_pred")).drop("lang_pred", "score").toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the newest document."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, which share at least 80 % of their shingles."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice; every document is used."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_documents(docs, queries.tokenizer_json())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
