"""Fill-in-the-middle training texts: a document cut in three, with the middle part moved to the end.

Cuts are drawn in characters or lines, while texts are stored as UTF-8 bytes. Of each text only the
exceptions are recorded: the places of its multi-byte characters, with the bytes in excess of one
that they and those before them take. A binary search among them turns a place in characters into
one in bytes and back, and where there are none the two are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.llm.words import slices, text_bytes

#: Marks in front of the parts. A text that has one of them already stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass
class Exceptions:
    """The multi-byte characters of a text: place of each in characters, and excess bytes up to and with it."""

    chars: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Exceptions:
        """From UTF-8 bytes: a character's first byte tells its length."""
        first = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
        excess = np.cumsum(extra)
        return cls(first - excess + extra, excess)

    def to_bytes(self, char: int) -> int:
        """Bytes in front of the character at ``char``."""
        before = int(np.searchsorted(self.chars, char))
        return char + (int(self.excess[before - 1]) if before else 0)

    def to_chars(self, byte: int) -> int:
        """Characters in front of a byte that begins one."""
        before = int(np.searchsorted(self.chars + self.excess, byte))
        return byte - (int(self.excess[before - 1]) if before else 0)


def draws(seed: int, key: object) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and a document's id only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def cut_places(data: np.ndarray, exceptions: Exceptions, unit: str, one: int, two: int) -> tuple[int, int, int]:
    """Number of units of a text, and the bytes at which its middle begins and ends."""
    if unit == "char":
        n = exceptions.to_chars(len(data))
        return n, *[exceptions.to_bytes(place) for place in sorted((one % (n + 1), two % (n + 1)))]
    ends = np.flatnonzero(data == 0x0A) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    bounds = np.append(0, ends)
    return len(ends), *[int(bounds[place]) for place in sorted((one % len(bounds), two % len(bounds)))]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, unit: str = "line", percent: int = 100, percent_suffix_first: int = 50) -> DataFrame:
    """Per document: ``id_col``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` is the number of units ("line" or "char") of the whole text, and two places among them,
    drawn from ``seed`` and the id, cut it. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first, in ``percent_suffix_first`` of 100 texts) or ``plain``: an empty or null text, one
    that has a mark, and those beyond ``percent`` of 100 stay as they are, without sizes of parts.
    Rows with the same id are cut by the same draws; a null id draws as the word None.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be 'line' or 'char', got {unit!r}")
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut_text(key: object, data: np.ndarray) -> tuple:
        one, two, whether, which = draws(seed, key)
        exceptions, text = Exceptions.of(data), data.tobytes()
        n, start, stop = cut_places(data, exceptions, unit, one, two)
        if not text or any(mark in text for mark in marks) or whether % 100 >= percent:
            return n, "plain", None, None, text
        prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
        before = exceptions.to_chars(start)
        sizes = before, exceptions.to_chars(stop) - before
        if which % 100 < percent_suffix_first:
            return n, "spm", *sizes, b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
        return n, "psm", *sizes, b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                ids = batch["id"].slice(at, len(texts))
                data, offsets = text_bytes(texts)
                found = zip(*[cut_text(key, data[a:b]) for key, a, b in zip(ids.to_pylist(), offsets[:-1], offsets[1:])])
                kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
                n, form, prefix, middle, output = (pa.array(column, kind) for column, kind in zip(found, kinds))
                yield pa.record_batch([ids, n, form, prefix, middle, output.cast(pa.string())], names=names)

    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [rows.schema["id"].dataType, LongType(), StringType(), LongType(), LongType(), StringType()]
    return rows.mapInArrow(transform, StructType([StructField(name, kind) for name, kind in zip(names, kinds)]))


def restored_text(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*[parts[place] for place in places]) for name, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)
