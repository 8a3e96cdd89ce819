"""Removing passages that repeat across documents, with suffix trees split by prefix.

A passage repeats where an inner node of the suffix tree of all documents' words, ``LENGTH`` words
deep or more, has suffixes of several documents below it. Every document but the smallest then
loses the passage. The tree is never built as a whole:

- Each suffix is filed under a key taken from its first ``LENGTH`` words: the least hash among
  their short word runs. Neighbouring suffixes share keys, so few keys stand for many suffixes,
  and suffixes that meet in a deep node always have equal keys. Keys that only one document has
  are dropped at once: nothing below them repeats.
- The other keys are dealt into groups that fit in memory, and each group builds its own subtree.
  Nodes above ``LENGTH`` words cannot hold a passage, so the tree starts there: its letters are
  the names of ``LENGTH`` consecutive words, and a node of d letters is d - 1 words deeper.
- A key with too many suffixes for one group is lengthened to the full ``LENGTH`` words. Then
  each key is a node by itself and only needs its smallest document, which Spark combines before
  shuffling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_keys
from contrail.llm.words import runs, slices, split_words

LENGTH = 50  # words of the shortest passage to remove
SHORT = 8  # words of the runs whose least hash is the key
HOT = 20_000  # suffixes under one key beyond which it is lengthened
GROUP = 1_000_000  # suffixes of one group of subtrees, which a task holds in memory


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done * 2 <= width:
        hashes = np.minimum(hashes[:-done], hashes[done:])
        done *= 2
    return np.minimum(hashes[: len(hashes) - (width - done)], hashes[width - done :])


def _suffixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every suffix of ``LENGTH`` words or more: text, word at which it starts, key and name."""
    words = split_words(texts)
    if len(words.hashes) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    owner = np.repeat(np.arange(len(texts)), words.counts)
    names = runs(words.hashes, LENGTH)
    keys = _least(runs(words.hashes, SHORT), LENGTH - SHORT + 1)
    whole = np.flatnonzero(np.arange(len(names)) + LENGTH <= words.first[1:][owner[: len(names)]])
    of = owner[whole]
    return of, whole - words.first[of], keys[whole], names[whole]


def _stretches(of: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a new text or key begins."""
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (keys[1:] != keys[:-1])
    return np.flatnonzero(new)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"], 2_000_000):
            of, _, keys, _ = _suffixes(texts)
            first = _stretches(of, keys)
            sizes = np.diff(np.append(first, len(of)))
            ids = batch["id"].slice(at, len(texts)).take(pa.array(of[first]))
            yield pa.record_batch([ids, pa.array(keys[first].astype(np.int64)), pa.array(sizes)], names=["id", "key", "n"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of suffixes under the keys listed with each text, with their names."""
    for batch in batches:
        for at, texts in slices(batch["text"], 2_000_000):
            of, start, keys, names = _suffixes(texts)
            listed = batch["keys"].slice(at, len(texts))
            lengths = np.diff(listed.offsets.to_numpy())
            flat = listed.flatten()
            wanted = np.rec.fromarrays([np.repeat(np.arange(len(texts)), lengths), flat.field("key").to_numpy()])
            first = _stretches(of, keys)
            if not len(first):
                continue
            have = np.rec.fromarrays([of[first], keys[first].astype(np.int64)])
            order = np.argsort(wanted)
            place = np.minimum(np.searchsorted(wanted, have, sorter=order), len(wanted) - 1)
            match = wanted[order[place]] == have
            ends = np.append(first[1:], len(of))
            pick = np.flatnonzero(match)
            counts = (ends - first)[pick]
            inside = np.arange(counts.sum()) + np.repeat(first[pick] - np.cumsum(counts) + counts, counts)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), names[inside].astype(np.int64))
            hot = flat.field("hot").take(pa.array(order[place[pick]]))
            ids = batch["id"].slice(at, len(texts)).take(pa.array(of[first[pick]]))
            yield pa.record_batch([ids, pa.array(have.f1[pick]), hot, pa.array(start[first[pick]]), lists], names=["id", "key", "hot", "start", "names"])


def sorted_suffixes(letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many letters each shares with the one before it.

    ``left`` says how many letters each suffix has. Suffixes are ranked by their first 1, 2, 4, ...
    letters until no rank splits any further; from then on equal ranks mean equal suffixes.
    """
    n, ranks = len(letters), [np.unique(letters, return_inverse=True)[1]]
    while True:
        width, rest = 1 << (len(ranks) - 1), np.zeros(n, np.int64)
        longer = np.flatnonzero(left > width)
        rest[longer] = ranks[-1][longer + width] + 1
        finer = np.unique(ranks[-1] * (n + 1) + rest, return_inverse=True)[1]
        if finer.max() == ranks[-1].max():
            break
        ranks.append(finer)
    order = np.argsort(ranks[-1], kind="stable")
    one, other = order[:-1], order[1:]
    shared = np.where(ranks[-1][one] == ranks[-1][other], left[one], 0)
    for level in reversed(range(len(ranks))):
        open_pairs = np.flatnonzero(shared < np.minimum(left[one], left[other]))
        done = shared[open_pairs]
        same = ranks[level][one[open_pairs] + done] == ranks[level][other[open_pairs] + done]
        shared[open_pairs[same]] += 1 << level
    return order, np.append(0, np.minimum(shared, np.minimum(left[one], left[other])))


def deepest_repeats(ids: np.ndarray, order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each suffix, the depth of the deepest node that also has a smaller id below it, or 0.

    A node of depth d is a stretch of sorted suffixes that share d letters. The tree is walked
    down from one depth with nodes to the next, without nodes that have a single id below them.
    """
    found, depth = np.zeros(len(ids), np.int64), 0
    while (deeper := shared[shared > depth]).size:
        depth = deeper.min()
        node = np.flatnonzero(shared < depth)
        sizes = np.diff(np.append(node, len(order)))
        later = ids[order] > np.repeat(np.minimum.reduceat(ids[order], node), sizes)
        found[order[later]] = depth
        several = np.repeat(np.logical_or.reduceat(later, node), sizes)
        order, shared = order[several], shared[several]
    return found


def _subtrees(table: pa.Table) -> pa.Table:
    """Words to remove, from the subtree of one group: the repeats that no earlier start makes longer."""
    table = table.combine_chunks()
    lists = table["names"].combine_chunks()
    lengths, names = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    stretch = np.repeat(np.arange(len(lengths)), lengths)
    ids = table["id"].to_numpy()[stretch]
    start = np.repeat(table["start"].to_numpy() - np.cumsum(lengths) + lengths, lengths) + np.arange(len(names))
    # suffixes whose first letter only one document has are leaves below the root
    by_name = np.argsort(names, kind="stable")
    node = np.flatnonzero(np.append(True, names[by_name][1:] != names[by_name][:-1]))
    several = np.minimum.reduceat(ids[by_name], node) < np.maximum.reduceat(ids[by_name], node)
    inner = np.sort(by_name[np.repeat(several, np.diff(np.append(node, len(names))))])
    ids, start, names, stretch = ids[inner], start[inner], names[inner], stretch[inner]
    if not len(ids):
        return pa.table({"id": ids, "start": start, "stop": start})
    follows = np.append(False, (stretch[1:] == stretch[:-1]) & (start[1:] == start[:-1] + 1))
    first = np.flatnonzero(~follows)
    ends = np.append(first[1:], len(ids))
    depth = deepest_repeats(ids, *sorted_suffixes(names, np.repeat(ends, ends - first) - np.arange(len(ids))))
    whole = (depth > 0) & ~(follows & (np.append(0, depth[:-1]) == depth + 1))
    return pa.table({"id": ids[whole], "start": start[whole], "stop": start[whole] + depth[whole] - 1 + LENGTH})


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"]):
            words = split_words(texts)
            cuts = batch["cuts"].slice(at, len(texts))
            lengths = np.diff(cuts.offsets.to_numpy()) if len(cuts) else np.zeros(0, int)
            base = np.repeat(words.first[:-1], lengths)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, base + cuts.flatten().field("start").to_numpy(), 1)
            np.add.at(change, base + cuts.flatten().field("stop").to_numpy(), -1)
            gone, data, rows = np.cumsum(change[:-1]) > 0, words.data.tobytes(), []
            for a, b in zip(words.first[:-1], words.first[1:]):
                stay = np.flatnonzero(~gone[a:b]) + a
                kept = b" ".join([data[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())])
                rows.append((b - a, b - a - len(stay), kept.decode("utf-8", "replace")))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([batch["id"].slice(at, len(texts)), *columns], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in ``LENGTH`` consecutive words that also stand in a document with a
    smaller id. The words that stay are joined by single spaces. A null or empty text has no
    words; shorter texts lose none. Ids must be whole numbers, unique and not null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = cut(texts.mapInArrow(_keys, "id long, key long, n long"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.sum("n").alias("n")).where("least < most")
    shared = cut(shared.select("key", "n", (F.col("n") > HOT).alias("hot")))
    of_text = join_keys(keys.select("id", "key"), shared.select("key", "hot"), "key").groupBy("id").agg(F.collect_set(F.struct("key", "hot")).alias("keys"))
    named = cut(texts.join(of_text, "id").mapInArrow(_named, "id long, key long, hot boolean, start long, names array<long>"))
    groups = -(-(shared.where("not hot").agg(F.sum("n")).first()[0] or 1) // GROUP)
    groups = max(groups, docs.sparkSession.sparkContext.defaultParallelism)
    group = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")
    cold = named.where("not hot").select(group, "id", "start", "names").groupBy("group").applyInArrow(_subtrees, "id long, start long, stop long")
    # a lengthened key is a node of its own
    nodes = named.where("hot").select("id", "start", F.posexplode("names").alias("at", "name"))
    smallest = nodes.groupBy("name").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("name", "least")
    start = F.col("start") + F.col("at")
    hot = join_keys(nodes, smallest, "name").where("id > least").select("id", start.alias("start"), (start + LENGTH).alias("stop"))
    cuts = cold.union(hot).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    rows = texts.join(cuts, "id", "left").withColumn("cuts", F.coalesce("cuts", none))
    return rows.mapInArrow(_removed, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
