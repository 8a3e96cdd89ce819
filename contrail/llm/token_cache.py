"""Encoding texts in chunks that repeat, so that a tokenizer sees each distinct chunk once.

A byte-level BPE tokenizer first cuts a text by a pattern. It always cuts where white space
begins and between a letter and most marks after it, whatever else the text holds. What stands
between such places gets the same ids alone as inside its text. Words repeat a lot and texts
don't, so ids are kept by chunk, and a batch of texts is cut and put together as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contrail.llm.words import text_bytes

#: Bytes before the last one of white space beyond ASCII, such as U+00A0 or U+3000, and of some other characters.
WIDE_GAP = np.frombuffer(b"\xc2\x80\x81\x9a", np.uint8)


def _within(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie between two ASCII characters, both included."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, one after another, and how many stand before each text and in all."""
    data, offsets = text_bytes(texts)
    before, here = data[:-1], data[1:]
    gap = _within(here, "\t", "\r") | (here == ord(" "))
    mark = _within(here, "!", "&") | _within(here, "(", ",") | _within(here, ".", "/") | _within(here, ":", ";") | (here == ord("?"))
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = gap & (before > ord(" ")) | mark & _within(before | 32, "a", "z")
    # A gap may go on from white space beyond ASCII. Leaving texts whole there is right as well.
    wide = np.flatnonzero(begins[1:] & (before > 127))
    begins[wide[np.isin(data[wide - 1], WIDE_GAP)] + 1] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return found, np.searchsorted(starts, offsets)


def byte_letters() -> list[str]:
    """The printable letter by which the vocabulary writes each byte: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


class ChunkCache(dict):
    """Token ids by chunk, as bytes. ``encode`` gives those of a list of chunks not met before.

    Holds about ``most`` chunks besides those of the texts at hand, then starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = 150_000):
        super().__init__()
        self.encode, self.most = encode, most

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many stand before each text and in all."""
        found, first = chunks(texts)
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > self.most:
            self.clear()
        ids_of = list(map(self.get, distinct))
        new = [at for at, ids in enumerate(ids_of) if ids is None]
        for at, ids in zip(new, self.encode([distinct[at] for at in new]), strict=True):
            self[distinct[at]] = ids_of[at] = ids
        ids = pa.array(ids_of, pa.large_binary()).take(coded.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()) // 4)
        return np.frombuffer(ids.buffers()[2] or b"", "<u4", int(ends[-1])), ends[first]
