"""Cutting lineage, joining safely under skew, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.stored import cut, discard

#: A side of a join is broadcast only if it has been counted and holds no more rows than this.
BROADCAST_ROWS = 200_000


def join_keys(rows: DataFrame, keyed: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with one row per key, whatever share of the rows one key holds.

    ``keyed`` usually comes from grouping by the key and is partitioned by it already. Joining
    on a second column, derived from the key, makes Spark shuffle both sides for this join
    alone, and only such a join can be split at run time when a key is hot.
    """
    part = F.crc32(F.col(key).cast("string").cast("binary"))
    return rows.withColumn("_part", part).join(keyed.withColumn("_part", part), [key, "_part"], how).drop("_part")


def join_counted(rows: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table that is probably small: broadcast if a count proves it, else shuffled.

    ``small`` should be cut first, since counting computes it.
    """
    return rows.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def keep_rows(docs: DataFrame, row: Column, judged: DataFrame) -> DataFrame:
    """The documents without those that ``judged`` drops, and one only of those that share a key ``row``.

    ``judged`` has the key ``_row`` and ``kept`` once for each document that is dropped or shares
    its key; other documents may be missing. The documents may have columns of any name.
    """
    verdicts = judged.groupBy("_row").agg(F.max("kept").alias("_kept"), F.count("*").alias("_n"))
    verdicts = cut(verdicts.where("not _kept or _n > 1"))
    marked = join_counted(docs.select(row.alias("_row"), F.struct("*").alias("_doc")), verdicts, "_row", "left")
    once = marked.where("_n is null").select("_doc.*")
    if verdicts.where("_kept").isEmpty():
        return once
    # which of them stays depends on their values alone, so a task that runs again keeps the same
    shared = marked.where("_kept").groupBy("_row").agg(F.max_by("_doc", F.xxhash64("_doc")).alias("_doc"))
    return once.union(shared.select("_doc.*"))


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of a few links reaches."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pa.record_batch([pa.array(list(above), pa.int64()), pa.array([top(node) for node in list(above)], pa.int64())], names=["id", "into"])


def components(nodes: DataFrame, links: DataFrame, few: int = BROADCAST_ROWS) -> DataFrame:
    """Smallest id reachable from each node: columns ``id`` and ``component_id``.

    ``nodes`` has a column ``id``; ``links`` has ``a`` and ``b`` in either order. In every round
    the ids get a new random order, each node merges into the first of its neighbours and itself,
    and links inside merged nodes vanish. At most two thirds of the nodes are expected to stay, so
    the number of rounds grows with the logarithm of the longest chain. Once no more than ``few`` links
    are left, one task merges the rest. Nodes without a link take no part.
    """
    edges = cut(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    merged: list[DataFrame] = []
    while left := edges.count():
        if left <= few:
            merged.append(cut(edges.coalesce(1).mapInArrow(_merge_all, "id long, into long")))
            break
        place = lambda name: F.xxhash64(F.lit(len(merged)), name)
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(place("b").alias("place"), "b")).alias("first"))
        into = cut(first.select("id", F.when(F.col("first.place") < place("id"), F.col("first.b")).otherwise(F.col("id")).alias("into")))
        moved = edges
        for side in ("a", "b"):
            moved = join_keys(moved, into.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("into", side)
        moved = cut(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
        discard(edges)
        edges = moved
        merged.append(into)
    if not merged:
        return nodes.select("id", F.col("id").alias("component_id"))
    last = merged.pop()
    while merged:
        earlier = merged.pop()
        step = last.select(F.col("id").alias("into"), F.col("into").alias("last"))
        both = cut(join_keys(earlier, step, "into", "left").select("id", F.coalesce("last", "into").alias("into")))
        discard(earlier, last)
        last = both
    least = last.groupBy("into").agg(F.min("id").alias("component_id"))
    found = cut(join_keys(last, least, "into").select("id", "component_id"))
    discard(last)
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))


def bucket_links(rows: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever rows sharing a ``bucket`` can be connected by confirmed pairs.

    ``rows`` has distinct pairs of ``id`` and ``bucket``; ``confirm`` keeps those of the pairs
    ``a`` < ``b`` that are links. In every round some members of a bucket are its centres: they
    are compared with all members outside their component and then leave the bucket, which is
    done once its members are connected. The first centre is the member that meets most others
    over all buckets, as an original does whose variants resemble only it. Later rounds add
    centres drawn by a hash, four times as many each time, so only members that really differ
    are compared one by one.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = cut(join_keys(rows, sizes, "bucket"))
    met = rows.groupBy("id").agg(F.sum("n").alias("met"))
    rows = cut(join_keys(rows.drop("n"), met, "id").withColumn("component_id", F.col("id")))
    links, more = None, 0
    while True:
        open_buckets = rows.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("top"), F.count("*").alias("n"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        drawn = F.pmod(F.xxhash64("id", "bucket"), F.col("n")) < more
        rows = join_keys(rows, open_buckets.where("low < high"), "bucket").withColumn("central", (F.col("id") == F.col("top.id")) | drawn)
        rows = cut(rows.select("id", "bucket", "met", "component_id", "central"))
        if rows.isEmpty():
            return links if links is not None else rows.select(F.col("id").alias("a"), F.col("id").alias("b"))
        centres = rows.where("central").select("bucket", F.col("id").alias("centre"), F.col("component_id").alias("of_centre"))
        pairs = join_keys(rows, centres, "bucket").where("component_id <> of_centre and (not central or id < centre)")
        found = cut(confirm(cut(pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())))
        rows, more = rows.where("not central").drop("central"), 4 * more + 3
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(rows.select("id").distinct(), links)
            rows = cut(join_keys(rows.drop("component_id"), labels, "id"))


def attach(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with the columns of ``values`` (by ``id``) for both, as structs ``of_a`` and ``of_b``."""
    value = F.struct(*[c for c in values.columns if c != "id"])
    for side in ("a", "b"):
        pairs = join_keys(pairs, values.select(F.col("id").alias(side), value.alias(f"of_{side}")), side)
    return pairs
