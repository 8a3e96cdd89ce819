"""Words of whole texts as 64-bit hashes, found for a batch of texts at once with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Those bytes never
occur inside a multi-byte UTF-8 character, so working on bytes finds the same words as working
on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP = np.zeros(256, dtype=bool)
GAP[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of a hash can serve as a key."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * STEP + right)


@dataclass
class Words:
    """Words of several texts: text ``i`` holds words ``first[i]`` to ``first[i + 1] - 1``."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each; a null text is empty."""
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each text, with A-Z read as a-z if ``lower``."""
    data, offsets = text_bytes(texts)
    if lower:
        data = ASCII_LOWER[data]
    inside = ~GAP[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, ends, first, np.zeros(0, np.uint64))
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), BASE, dtype=np.uint64))
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return Words(data, starts, ends, first, mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths)))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last ``length - 1`` have none.

    Built by doubling: runs of 1, 2, 4, ... words, then two that overlap.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    width, h = 1, hashes
    while width * 2 <= length:
        h = pair(h[:-width], h[width:])
        width *= 2
    if width < length:
        h = pair(h[: len(hashes) - length + 1], h[length - width :])
    return h


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a column of texts of about ``most_bytes`` each (one text at least), with their starts."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
