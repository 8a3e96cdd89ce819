"""The operators applied to the stored tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, byte_convnet, disclosure, exact_dedup, fill_in_middle as fim, merkle, mixing, near_dedup, near_vectors, repeated_passages, secret_links, token_files, toxicity as toxic_texts
from contrail.session import shared_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level vocabulary from a folder of tokenizer files, by default ``$TOKENIZER_DIR``."""
    return token_files.read_text(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _fold(parts: int):
    """Which of ``parts`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file and read back where each lies and its checksum."""
    path = shared_dir(spark, "token-ids")
    token_files.write_token_file(_documents(spark, tables_dir), path, tokenizer_json())
    return token_files.token_checksums(spark, path)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    scored = toxic_texts.score_toxicity(docs, toxic_texts.learn_toxicity(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand in an earlier one."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    network = byte_convnet.learn_languages(docs.where(_fold(3) != 1), "text", "lang", "doc_id")
    predicted = byte_convnet.predict_languages(docs.select("doc_id", "text"), network)
    return predicted.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order in which no source is lost and the smallest is used at most twice."""
    return mixing.mixed_order(_documents(spark, tables_dir))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(_documents(spark, tables_dir), tokenizer_json())


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with weak ones where their counterpart stands nearby."""
    spans = secret_links.secret_spans(_documents(spark, tables_dir))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return spans.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.exact_copies(_documents(spark, tables_dir))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, and whether each still leads to the root once some are altered."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    claimed = merkle.record_digest(*[F.when(altered, F.col(f) + 1).otherwise(F.col(f)) if f == "n_chars" else f for f in fields])
    found = merkle.merkle_manifest(_documents(spark, tables_dir), merkle.record_digest(*fields), carry={"claimed": claimed})
    proof = F.sha2(merkle.sibling_digests(F.col("proof")).cast("binary"), 256).alias("proof_sha256")
    found = found.select("doc_id", "leaf", "subroot", "root", proof, merkle.folded_root("claimed", "proof").alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def middle_last_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document with its middle lines moved to the end, and of the text restored from that."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    cut = fim.fill_in_middle(_documents(spark, tables_dir))
    restored = digest(fim.restored_text(F.col("form"), F.col("output")))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), restored.alias("restored_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with the terms nearby that give it away."""
    spans = disclosure.personal_spans(_documents(spark, tables_dir))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return spans.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")
