"""Near-duplicate documents by MinHash over word shingles.

One-permutation hashing gives a set one minimum per bin from a single hash of each shingle;
empty bins take over the minimum of a bin drawn by a hash (optimal densification). Sets that
agree in a whole band of bins share a bucket.

Candidate edges form stars, so their number grows with the members of a bucket, not with its
pairs. The members of a bucket are sorted by their signatures and compared in groups of fixed
size; each is joined to those it resembles most, and every group to a tree. In a bucket larger
than one group all members are also compared with the one that meets most others, as an original
does whose variants resemble only it. These edges connect nearly all that belongs together. Where a
bucket still holds several components, every pair between two of them is compared as well, so
no pair of a bucket is left out: first by the parity of their shingles in each of 1,024 cells. Sets
differ in at least as many shingles as cells, so this rules out pairs for certain, and the full
sets are fetched for few others. A link needs the full sets to agree, so a wrong candidate never
links.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import attach, components, cut, discard, join_counted, join_keys, keep_rows
from contrail.llm.words import mix, pair, runs, slices, split_words

SHINGLE = 5
BINS = 320
CELLS = 1024  # of the parity sketch
MISSED = 3e-5  # most pairs at the wanted similarity that may share no band
GROUP, OVERLAP = 256, 32  # members of a bucket compared at once, and those that the next group repeats
NEAREST = 4  # edges of each member to those it resembles most in a group
SHARE = 2048  # members of a bucket that one task compares with all its others


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another in order, and the text of each.

    A text with fewer words than a shingle is one shingle of all its words; without words it has none.
    """
    words = split_words(texts, lower=True)
    counts = words.counts
    hashes = runs(words.hashes, SHINGLE)
    owner = np.repeat(np.arange(len(texts)), counts)
    whole = np.arange(len(hashes)) + SHINGLE <= words.first[1:][owner[: len(hashes)]]
    found, of = [hashes[whole]], [owner[: len(hashes)][whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(mix(runs(words.hashes, n)[words.first[short]] + np.uint64(n)))
            of.append(short)
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], of[new]


def signatures(hashes: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """One minimum per text and bin; a text without shingles keeps the largest value everywhere."""
    empty = np.uint64(2**64 - 1)
    least = np.full(n * BINS, empty)
    np.minimum.at(least, of * BINS + (mix(hashes) % np.uint64(BINS)).astype(np.int64), hashes)
    least = least.reshape(n, BINS)
    known, filled, bins = least != empty, least.copy(), np.arange(BINS, dtype=np.uint64)
    open_rows = np.flatnonzero(known.any(axis=1) & ~known.all(axis=1))
    attempt = 0
    while len(open_rows):
        attempt += 1
        drawn = (pair(bins, np.full(BINS, attempt, np.uint64)) % np.uint64(BINS)).astype(np.int64)
        some = filled[open_rows]
        take = (some == empty) & known[open_rows][:, drawn]
        some[take] = least[open_rows][:, drawn][take]
        filled[open_rows] = some
        open_rows = open_rows[(some == empty).any(axis=1)]
    return filled


def parities(hashes: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Whether each cell holds an odd number of a text's shingles, as one bit per cell in 64-bit integers.

    A shingle that only one of two texts has changes one bit, so their bits differ in no more
    places than their sets.
    """
    cells = (mix(hashes) % np.uint64(CELLS)).astype(np.int64)
    odd = np.bincount(of * CELLS + cells, minlength=n * CELLS).reshape(n, CELLS) % 2
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def band_rows(percent: int) -> int:
    """Bins of a band: as many as still let all but ``MISSED`` of the pairs with that similarity meet."""
    return max((rows for rows in range(1, 33) if (1 - (percent / 100) ** rows) ** (BINS // rows) <= MISSED), default=1)


def _sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    height = band_rows(percent)
    count_bands = BINS // height
    for batch in batches:
        for at, texts in slices(batch["text"], 500_000):
            hashes, of = shingle_sets(texts)
            n = len(texts)
            sizes = np.bincount(of, minlength=n)
            keys = np.zeros(n, np.uint64)
            np.add.at(keys, of, mix(hashes + np.uint64(1)))
            for i in range(0, n, 1024):
                part = slice(*np.searchsorted(of, [i, i + 1024]))
                count = min(1024, n - i)
                bins = signatures(hashes[part], of[part] - i, count)
                bands = bins[:, :count_bands]
                for row in range(1, height):
                    bands = pair(bands, bins[:, row * count_bands : (row + 1) * count_bands])
                bands = (bands + np.arange(count_bands, dtype=np.uint64)).astype(np.int64)
                bits = np.packbits((mix(bins) & np.uint64(1)).astype(np.uint8), axis=1)
                lists = pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * count_bands, bands.ravel())
                words = np.hstack([bits.view(np.int64), parities(hashes[part], of[part] - i, count)])
                words = pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * words.shape[1], words.ravel())
                rows = slice(i, i + count)
                columns = [batch["id"].slice(at + i, count), pa.array(sizes[rows]), pa.array(keys[rows].astype(np.int64)), lists]
                yield pa.record_batch([*columns, pa.array([r.tobytes() for r in bits], pa.binary()), words], names=["id", "n_shingles", "key", "bands", "bits", "words"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"], 500_000):
            hashes, of = shingle_sets(texts)
            offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch([batch["id"].slice(at, len(texts)), pa.ListArray.from_arrays(offsets, hashes.astype(np.int64))], names=["id", "shingles"])


def group_edges(signs: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edges between the rows of a group, as places of both ends and their estimated similarity.

    ``signs`` has one bit of each bin as -1 or 1. Each row is joined to its ``NEAREST`` and all rows
    to a tree of greatest similarity, as far as an edge reaches what one of its ends asks for at ``least``.
    """
    n = len(signs)
    alike = signs @ signs.T / signs.shape[1]
    np.fill_diagonal(alike, -2)
    wanted = alike >= np.minimum(least[:, None], least)
    if n <= NEAREST + 1:
        left, right = np.nonzero(np.triu(wanted))
        yield left, right, alike[left, right]
        return
    left = np.repeat(np.arange(n), NEAREST)
    right = np.argpartition(-alike, NEAREST - 1, axis=1)[:, :NEAREST].ravel()
    ends, best, source = np.zeros((n - 1, 2), np.int64), alike[0].copy(), np.zeros(n, np.int64)
    outside = np.ones(n, dtype=bool)
    outside[0] = False
    for i in range(n - 1):
        new = int(np.where(outside, best, -3).argmax())
        ends[i] = source[new], new
        outside[new] = False
        nearer = alike[new] > best
        best[nearer], source[nearer] = alike[new][nearer], new
    left, right = np.append(left, ends[:, 0]), np.append(right, ends[:, 1])
    some = wanted[left, right]
    yield left[some], right[some], alike[left[some], right[some]]


def _signs(packed: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1).astype(np.float32) * 2 - 1


def _least(n_shingles: np.ndarray, percent: int) -> np.ndarray:
    """Estimates below this are surely too small: four standard errors under the wanted similarity."""
    return percent / 100 - 2.1 / np.sqrt(np.clip(n_shingles, 1, BINS))


def _edges(percent: int):
    """Edges from rows sorted by bucket; the rows of a bucket may span batches."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            parts = [part for part in (rest, batch) if part is not None and part.num_rows]
            if not parts:
                continue
            rows = pa.concat_batches(parts)
            ids, buckets = rows["id"].to_numpy(), rows["bucket"].to_numpy()
            signs, least = _signs(rows["bits"].to_pylist()), _least(rows["n_shingles"].to_numpy(), percent)
            starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])).tolist()
            found, at = [], 0
            for start, stop in zip(starts, [*starts[1:], len(ids)]):
                at = start
                while at < stop and (stop < len(ids) or batch is None or stop - at >= GROUP):
                    end = min(at + GROUP, stop)
                    found += [(ids[at + left], ids[at + right], alike) for left, right, alike in group_edges(signs[at:end], least[at:end])]
                    at = stop if end == stop and (stop < len(ids) or batch is None) else end - OVERLAP
            rest = rows.slice(at) if batch is not None else None
            hubs = np.flatnonzero(rows["hub"].is_valid().to_numpy(zero_copy_only=False))
            if len(hubs):
                hub = rows.take(pa.array(hubs))
                alike = (_signs(hub["hub_bits"].to_pylist()) * signs[hubs]).mean(axis=1)
                near = (alike >= least[hubs]) & (hub["hub"].to_numpy() != ids[hubs])
                found.append((hub["hub"].to_numpy()[near], ids[hubs][near], alike[near]))
            if found:
                left, right, alike = map(np.concatenate, zip(*found))
                yield pa.record_batch([np.minimum(left, right), np.maximum(left, right), alike.astype(float)], names=["a", "b", "alike"])

    return edges


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """Each ``id`` with every ``bucket`` that it shares and the number ``n`` of its members."""
    rows = sketches.select("id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return cut(join_keys(rows, sizes, "bucket"))


def candidate_edges(sketches: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` worth checking first, with their estimated similarity ``alike``.

    ``sketches`` has distinct ids with ``n_shingles``, ``bands`` and ``bits``; ``shared`` their buckets.
    """
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    members = join_keys(shared, join_keys(sketches.select("id", "n_shingles", "bits"), met, "id"), "id")
    members = cut(members.withColumn("place", F.substring(F.concat("bits", "bits"), (F.pmod("bucket", F.lit(BINS // 8)) + 1).cast("int"), F.lit(8))))
    hubs = members.where(F.col("n") > GROUP).groupBy("bucket").agg(F.max(F.struct("met", "id", "bits")).alias("top"))
    hubs = cut(hubs.select("bucket", F.col("top.id").alias("hub"), F.col("top.bits").alias("hub_bits")))
    ordered = join_counted(members, hubs, "bucket", "left").repartitionByRange("bucket", "place").sortWithinPartitions("bucket", "place")
    found = ordered.select("id", "bucket", "n_shingles", "bits", "hub", "hub_bits").mapInArrow(_edges(percent), "a long, b long, alike double")
    found = cut(found.groupBy("a", "b").agg(F.max("alike").alias("alike")))
    discard(members, hubs)
    return found


def _unlike_bits(start: int, stop: int) -> Column:
    """In how many bits the integers ``start`` to ``stop`` of ``words`` differ between rows ``x`` and ``y``."""
    return reduce(add, [F.bit_count(F.get("x.words", F.lit(i)).bitwiseXOR(F.get("y.words", F.lit(i)))) for i in range(start, stop)])


def pairs_apart(sketches: DataFrame, shared: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of a bucket in different components whose sizes and sketches allow a link.

    ``joined`` has the ``component_id`` of each id. Of two members in different components at least
    one is outside the bucket's largest, so only those are compared with all members.
    """
    rows = join_keys(shared.select("id", "bucket"), joined, "id")
    parts = rows.groupBy("bucket", "component_id").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "component_id")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    mixed = cut(mixed.where("parts > 1").select("bucket", F.col("top.component_id").alias("largest"), F.ceil(F.col("n") / SHARE).alias("shares")))
    rows = join_counted(rows, mixed, "bucket")
    least = percent / 100 - 2.1 / F.sqrt(F.least(F.greatest("n_shingles", F.lit(1)), F.lit(BINS)))
    rows = cut(join_keys(rows, sketches.select("id", "n_shingles", "words", least.alias("least")), "id"))
    outside = rows.where("component_id <> largest").withColumn("share", F.pmod(F.xxhash64("id"), "shares")).alias("x")
    every = rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).alias("y")
    once = (F.col("y.component_id") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    sizes = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
    alike = 1 - 2 * _unlike_bits(0, BINS // 64) / BINS >= F.least("x.least", "y.least")
    # sets that share p % of their union differ in at most (100 - p) / (100 + p) of their summed sizes
    close = _unlike_bits(BINS // 64, (BINS + CELLS) // 64) * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
    same = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.share") == F.col("y.share"))
    pairs = outside.join(every, same & (F.col("x.component_id") != F.col("y.component_id")) & once & sizes & alike & close)
    found = cut(pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    discard(mixed, rows)
    return found


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of shingles share at least ``percent`` in a hundred of
    their union. ``component_id`` is the smallest id that links reach, and that document is kept.
    A null, empty or blank text has no shingles and stays alone. Equal sets are compared once.
    Ids must be whole numbers and not null, and rows that share one must have the same text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = cut(texts.mapInArrow(lambda batches: _sketches(batches, percent), "id long, n_shingles long, key long, bands array<long>, bits binary, words array<long>"))
    same = sketches.where("n_shingles > 0").groupBy("key", "n_shingles").agg(F.min("id").alias("first"))
    same = cut(same.select(F.struct("key", "n_shingles").cast("string").alias("set"), "first"))
    chosen = cut(join_keys(sketches, same.select(F.col("first").alias("id")), "id").dropDuplicates(["id"]))

    def confirmed(some: DataFrame, sets: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
        union = F.size("of_a.shingles") + F.size("of_b.shingles") - both
        return cut(attach(some.select("a", "b"), sets).where(both * 100 >= union * percent).select("a", "b"))

    def full_sets(ids: DataFrame) -> DataFrame:
        return cut(join_counted(texts, ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>").dropDuplicates(["id"]))

    shared = shared_buckets(chosen)
    edges = candidate_edges(chosen, shared, percent)
    wanted = cut(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = full_sets(wanted)
    # first each document's likeliest edge, then only edges that would join two components
    best = edges.groupBy("b").agg(F.max(F.struct("alike", "a")).alias("top")).select(F.col("top.a").alias("a"), "b")
    links = confirmed(best, sets)
    apart, joined = edges.select("a", "b"), cut(components(wanted, links))
    for side in ("a", "b"):
        apart = join_keys(apart, joined.select(F.col("id").alias(side), F.col("component_id").alias(f"of_{side}")), side)
    links = links.union(confirmed(apart.where("of_a <> of_b"), sets))
    discard(edges, wanted, sets, joined)
    # then all pairs of a bucket that are still in different components
    found = cut(components(chosen.select("id"), links))
    rest = pairs_apart(chosen, shared, found, percent)
    if not rest.isEmpty():
        wanted = cut(rest.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        sets = full_sets(wanted)
        found = components(chosen.select("id"), links.union(confirmed(rest, sets)))
        discard(wanted, sets)
    discard(shared, rest)
    of_set = join_keys(same.withColumnRenamed("first", "id"), found, "id").select("set", "component_id")
    rows = sketches.select("id", "n_shingles", F.struct("key", "n_shingles").cast("string").alias("set"))
    rows = join_keys(rows, of_set, "set", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return rows.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, one of each group of near-duplicates: that with the smallest id.

    Ids may be null or repeated; rows with the same id and text count as one.
    """
    row = F.xxhash64(id_col, text_col)
    keyed = docs.select(row.alias("_row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(keyed, percent, "_row", "text").select("_row", "component_id").distinct()
    members = cut(join_keys(keyed.select("_row", "id"), groups, "_row"))
    least = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("least"))
    return keep_rows(docs, row, join_keys(members, least, "component_id").select("_row", (F.col("_row") == F.col("least._row")).alias("kept")))
