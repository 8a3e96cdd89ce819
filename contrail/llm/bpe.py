"""Byte-level BPE in plain Python: merging by rank with a heap, and decoding from the vocabulary.

The symbols of a piece form a doubly linked list. Every adjacent pair that can merge waits in a
priority queue by merge rank and position; the best one is taken and merged, and entries whose
symbols have changed since are skipped. Pieces are short and repeat, so a text costs little
more than looking up its chunks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from contrail.llm.token_cache import ChunkCache, byte_letters
from contrail.llm.words import slices

#: The split pattern of the byte-level vocabulary.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class Bpe:
    """Encoder and decoder of one vocabulary, from the text of its ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str, most_chunks: int = 150_000):
        stored = json.loads(tokenizer_json)
        letters = byte_letters()
        as_byte = {letter: byte for byte, letter in enumerate(letters)}
        vocabulary = stored["model"]["vocab"]
        self.byte_ids = [vocabulary[letter] for letter in letters]
        #: Ids are below ``base - 1``, which stands for the end of a piece; a pair is one number to base ``base``.
        self.base = max(vocabulary.values()) + 2
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocabulary[left] * self.base + vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.strings = {number: bytes(as_byte[letter] for letter in token) for token, number in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.strings |= {number: content.encode() for content, number in self.special.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.decimals = [str(number) for number in range(max(self.strings) + 1)]
        self.chunks = ChunkCache(lambda new: (array("I", self.encode_chunk(chunk)).tobytes() for chunk in new), most_chunks)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of the split pattern."""
        ids = [self.byte_ids[byte] for byte in piece.encode()]
        n, base, rank_of = len(ids), self.base, self.ranks.get
        # The end mark is also what stands before the first symbol, as ids[-1]; it merges with nothing.
        ids.append(base - 1)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # An entry is rank * n + position, so entries order by rank, then from left to right.
        queue = [rank * n + at for at in range(n) if (rank := rank_of(ids[at] * base + ids[at + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, at = divmod(heapq.heappop(queue), n)
            right = after[at]
            if rank_of(ids[at] * base + ids[right]) != rank:
                continue  # one of the two has merged since
            ids[at] = merged = self.merged[rank]
            ids[right] = -1
            after[at] = beyond = after[right]
            before[beyond] = at
            left = before[at]
            if (rank := rank_of(ids[left] * base + merged)) is not None:
                heapq.heappush(queue, rank * n + left)
            if (rank := rank_of(merged * base + ids[beyond])) is not None:
                heapq.heappush(queue, rank * n + at)
        return [number for number in ids[:n] if number >= 0]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk of text, in which special tokens stand for themselves."""
        ids, done = [], 0
        for found in self.special_pattern.finditer(chunk) if self.special_pattern else ():
            ids += self._plain(chunk[done : found.start()]) + [self.special[found[0]]]
            done = found.end()
        return ids + self._plain(chunk[done:])

    def _plain(self, text: str) -> list[int]:
        if text[text[:1] == " " :].isalpha():
            return self.merge(text)
        return [number for piece in PIECES.findall(text) for number in self.merge(piece)]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _bpe(tokenizer_json: str, most_chunks: int) -> Bpe:
    return Bpe(tokenizer_json, most_chunks)


def encode_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "token_ids", most_chunks: int = 150_000) -> DataFrame:
    """The documents with the ids of each whole text; null and empty texts get an empty list.

    A column that already has the name ``ids_col`` is replaced. A task remembers the ids of about
    ``most_chunks`` chunks; more cost memory beside the documents and save time.
    """

    kept = docs.drop(ids_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(tokenizer_json, most_chunks)
        for batch in batches:
            for at, texts in slices(batch[text_col], 1_000_000):
                ids, first = bpe.chunks.of_texts(texts)
                lists = pa.ListArray.from_arrays(first.astype(np.int32), ids.view(np.int32))
                yield pa.record_batch([*batch.slice(at, len(texts)).columns, lists], names=[*batch.schema.names, ids_col])
        bpe.chunks.clear()  # the worker process goes on with other tasks

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", most_chunks: int = 600_000) -> DataFrame:
    """Encode and decode every whole text: ``id_col``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``ids_sha256`` is that of the decimal ids joined by commas. Null and empty texts have no ids.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(tokenizer_json, most_chunks)
        for batch in batches:
            for at, texts in slices(batch["text"], 1_000_000):
                rows = []
                coded, first = bpe.chunks.of_texts(texts)
                for start, stop in pairwise(first):
                    ids = coded[start:stop].tolist()
                    listed = ",".join(map(bpe.decimals.__getitem__, ids))
                    rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                yield pa.record_batch([batch["id"].slice(at, len(texts)), *columns], names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(digests, f"{id_col} {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
