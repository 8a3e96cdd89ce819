"""Token ids in fixed-width bits: written in blocks with offsets, read back at random or in order.

A token file is a Parquet table with one row per block of documents. ``packed`` holds the ids
of the block one after another, each in the least number of bits that the vocabulary needs,
lowest bit first. ``doc_ids`` and ``offsets`` say which ids belong to which document, and
``start`` how many ids stand before the block in its part. Any document can be read from its
block alone, and a block unpacks in a few numpy steps.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.token_cache import ChunkCache, byte_letters
from contrail.llm.words import slices

BLOCKS = "part int, block int, bits int, start long, n_tokens long, doc_ids array<long>, offsets array<long>, packed binary"


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _chunk_ids(tokenizer_json: str) -> ChunkCache:
    """A cache from chunk to ids, as bytes of little-endian unsigned 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, letters = tokenizer.model, dict(enumerate(byte_letters()))
    space = letters[ord(" ")]

    def encode(new: list[str]) -> Iterator[bytes]:
        """A space and letters are one piece for the model; the tokenizer cuts anything else itself."""
        for chunk in new:
            if chunk[:1] == " " and chunk[1:].isalpha():
                word = space + chunk[1:] if chunk.isascii() else chunk.encode().decode("latin-1").translate(letters)
                ids = [token.id for token in model.tokenize(word)]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            yield array("I", ids).tobytes()

    return ChunkCache(encode, 1_500_000)


def bits_for(vocabulary: int) -> int:
    """Least number of bits in which every id below ``vocabulary`` fits."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop - 1`` of a block, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[start:stop].astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8)[first : -(-stop * bits // 8)]
    flat = np.unpackbits(raw, bitorder="little")[start * bits - first * 8 :][: (stop - start) * bits]
    return (flat.reshape(-1, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype="<u4")


def write_token_file(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 2_000_000
) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of id, each with ``end_id`` after it.

    A null or empty text is ``end_id`` alone. Rows that share an id all stand, in any order; a
    null id comes first. Spark's writer commits whole parts, so a task that runs again after an
    executor is lost replaces its part. ``block_bytes`` bounds the text of a block, unless one
    document is larger.
    """
    vocabulary = _vocabulary_size(tokenizer_json)
    bits = bits_for(max(vocabulary, end_id + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, start, number = _chunk_ids(tokenizer_json), 0, 0
        for batch in batches:
            for at, texts in slices(batch["text"], block_bytes):
                ids, first = cache.of_texts(texts)
                ids = np.insert(ids, first[1:], end_id)
                offsets = first + np.arange(len(first))
                row = {"part": batch["part"][0], "block": number, "bits": bits, "start": start, "n_tokens": len(ids)}
                row |= {"doc_ids": batch["id"].slice(at, len(texts)).to_pylist(), "offsets": offsets.tolist(), "packed": pack(ids, bits)}
                yield pa.RecordBatch.from_pylist([row], schema=_schema())
                start, number = start + len(ids), number + 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    rows = rows.sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    rows.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


@lru_cache(maxsize=1)
def _vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size()


def _schema() -> pa.Schema:
    whole, small = pa.int64(), pa.int32()
    return pa.schema([
        ("part", small), ("block", small), ("bits", small), ("start", whole), ("n_tokens", whole),
        ("doc_ids", pa.list_(whole)), ("offsets", pa.list_(whole)), ("packed", pa.binary()),
    ])


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file with ``before``, the number of ids in front of each in the whole file.

    Only one sum per part is ordered in one place, and there are as many parts as files. These
    sums are sent to the blocks, which stay where they are read.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(F.broadcast(parts.select("part", earlier.alias("earlier"))), "part").withColumn("before", F.col("earlier") + F.col("start")).drop("earlier")


def token_checksums(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: ``id_col``, ``start``, ``n_tokens`` and ``ids_crc32`` of its unpacked ids."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch[name][i] for name in batch.schema.names}
                offsets = np.array(block["offsets"].values)
                ids = unpack(block["packed"].as_buffer(), block["bits"].as_py(), 0, int(offsets[-1]))
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                starts = pa.array(offsets[:-1] + block["before"].as_py())
                yield pa.record_batch([block["doc_ids"].values, starts, pa.array(np.diff(offsets)), pa.array(crcs, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    return token_blocks(spark, path).select("doc_ids", "offsets", "bits", "packed", "before").mapInArrow(sums, f"{id_col} long, start long, n_tokens long, ids_crc32 long")
