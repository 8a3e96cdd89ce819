"""Near-duplicate embeddings by lattice hashing.

Random projections map a vector to a few blocks of eight numbers, and each block is decoded to
the nearest point of the E8 lattice. Vectors with equal points in all blocks of a table share a
bucket; a vector also looks into the buckets where one block has its next lattice point instead.
Every candidate is verified by cosine in double precision. Links are then counted exactly inside
each component, block of vectors by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import attach, bucket_links, components, cut, join_keys
from contrail.llm.words import mix, pair

TABLES, BLOCKS = 16, 3  # a pair with a cosine of 0.9 meets in at least one table 19 times in 20
SCALE = 1.2  # lattice units of a vector of length one
BLOCK_ROWS = 1000  # vectors compared at once when links are counted


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point to each row of eight numbers and a neighbouring one, in halves (whole numbers).

    E8 is the even-sum whole vectors together with the same shifted by a half. The nearest point
    of each kind is found by rounding and mending the sum; the nearer is the answer.
    """
    found = []
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(y - point)[odd].argmax(axis=1)
        off = y[odd, worst] - point[odd, worst]
        point[odd, worst] += np.where(off >= 0, 1, -1)
        found.append(point + shift)
    far = [((x - point) ** 2).sum(axis=1) for point in found]
    first = (far[0] <= far[1])[:, None]
    return tuple((np.where(first, a, b) * 2).astype(np.int64) for a, b in (found, found[::-1]))


def bucket_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """For each unit vector, its bucket in every table and the neighbouring buckets it looks into."""
    size = vectors.shape[1]
    keys = []
    for table in range(TABLES):
        random = np.random.default_rng([seed, table, size])
        directions = random.normal(size=(size, 8 * BLOCKS)) * SCALE / np.sqrt(8)
        points = [nearest_points(block) for block in np.split(vectors @ directions, BLOCKS, axis=1)]
        hashes = [[_hash(point) for point in both] for both in points]
        for other in (None, *range(BLOCKS)):
            key = np.full(len(vectors), table * 1000 + size, np.uint64)
            for i, both in enumerate(hashes):
                key = pair(key, both[i == other])
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def _hash(points: np.ndarray) -> np.ndarray:
    h = np.zeros(len(points), np.uint64)
    for column in points.T:
        h = mix(h * np.uint64(31) + column.astype(np.uint64))
    return h


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = np.diff(batch[column].offsets.to_numpy()) if batch.num_rows else np.zeros(0, int)
    for size in np.unique(sizes).tolist():
        yield size, batch.filter(pa.array(sizes == size))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, rows in _by_size(batch, "vector"):
            keys = bucket_keys(_matrix(rows["vector"], size))
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.record_batch([rows["id"], lists], names=["id", "buckets"])


def _similar(cosine: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in _by_size(batch, "u"):
                near = (_matrix(rows["u"], size) * _matrix(rows["v"], size)).sum(axis=1) >= cosine
                yield rows.select(["a", "b"]).filter(pa.array(near))

    return check


def _count_links(cosine: float):
    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own = table["own"].to_numpy()
        size = len(table["vector"][0])
        rows, ids, copies = _matrix(table["vector"].combine_chunks(), size), table["id"].to_numpy(), table["copies"].to_numpy()
        left, right = np.flatnonzero(own), np.flatnonzero(~own)
        links = np.zeros(len(left), np.int64)
        for at in range(0, len(right), BLOCK_ROWS):
            some = right[at : at + BLOCK_ROWS]
            near = rows[left] @ rows[some].T >= cosine
            links += near @ copies[some] - (near & (ids[left][:, None] == ids[some])).sum(axis=1)  # no link to itself
        return pa.table({"id": ids[left], "n_links": links})

    return count


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``cosine`` are linked; ``component_id`` is the smallest id
    that links reach, and that vector is kept. A vector that is null, empty or zero, or has a null
    or non-finite component, has no links, and vectors of different sizes never link. Ids must be
    whole numbers, unique and not null.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))
    ids = vectors.select(F.col(id_col).alias("id"))
    usable_rows = vectors.where(usable).select(F.col(id_col).alias("id"), vector.alias("vector"))
    # equal vectors are compared once, by the smallest id
    keyed = cut(usable_rows.select("id", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).cast("string").alias("same")))
    same = cut(keyed.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    good = cut(join_keys(usable_rows, same.select(F.col("first").alias("id"), "copies"), "id"))
    rows = cut(good.select("id", "vector").mapInArrow(_buckets, "id long, buckets array<long>"))

    def linked(pairs: DataFrame) -> DataFrame:
        both = attach(pairs, good.select("id", "vector")).select("a", "b", F.col("of_a.vector").alias("u"), F.col("of_b.vector").alias("v"))
        return both.where(F.size("u") == F.size("v")).mapInArrow(_similar(cosine), "a long, b long")

    links = bucket_links(rows.select("id", F.explode(F.array_distinct("buckets")).alias("bucket")), linked)
    found = cut(components(rows.select("id"), links))
    # every link lies inside a component, so blocks of a component's vectors are compared with each other
    sizes = found.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    members = join_keys(found, sizes, "component_id").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    members = join_keys(members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))), good, "id")
    other = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = other.select("component_id", F.col("block").alias("i"), F.col("with").alias("j"), "id", "vector", "copies", F.lit(True).alias("own"))
    right = other.select("component_id", F.col("with").alias("i"), F.col("block").alias("j"), "id", "vector", "copies", F.lit(False).alias("own"))
    counted = left.union(right).groupBy("component_id", "i", "j").applyInArrow(_count_links(cosine), "id long, n_links long")
    counted = counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    of_first = found.join(counted, "id", "left").withColumnRenamed("id", "first")
    of_same = same.join(of_first, "first").select("same", "component_id", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    result = ids.join(join_keys(keyed, of_same, "same").drop("same"), "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
