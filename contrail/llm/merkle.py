"""A manifest of a dataset as Merkle trees: one digest for all rows, and for each row a proof.

Each group of rows has a tree over its rows in order, and a last tree joins the groups. Digests
move forward in time: a node's label is greater than those of its children, and a priority queue
ordered by label hands every node the digests that its children sent. The queue is external. A
tree is cut into blocks of ``2 ** height`` neighbouring nodes, each worked off in one task with a
queue in memory, and messages that leave a block wait in Spark's sorted, spilling shuffle for the
next layer of blocks. A reversed sweep then sends each proof from a node to its children, layer by
layer, until the rows have theirs. A group of any size is so spread over many tasks, and the number
of layers grows with the logarithm of the rows.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.llm.shared import cut, discard, join_counted

HEIGHT = 10  # levels of a tree worked off in one block
LEFT, RIGHT = "<", ">"  # side on which a sibling stands, before its digest in a proof
NODE = "tree string, pos long, n long, digest string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields, each as its byte count, a colon and its value, or ``-`` if null."""
    texts = [(F.col(f"`{f}`") if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def block_levels(n: int, height: int) -> int:
    """Levels that a block lifts its nodes in a tree with ``n`` nodes left: up to the root at most."""
    return min(height, (n - 1).bit_length())


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], str]]:
    """The digest on top of a block, and the digest of every node in it by level and place."""
    nodes, queue = {}, [(0, at, digest) for at, digest in enumerate(digests)]
    while queue:
        level, at, digest = heapq.heappop(queue)
        nodes[level, at] = digest
        if level == levels:
            continue
        if at % 2 == 0 and queue and queue[0][:2] == (level, at + 1):
            nodes[level, at + 1] = sibling = heapq.heappop(queue)[2]
            digest += sibling
        heapq.heappush(queue, (level + 1, at // 2, _sha(digest)))
    return nodes[levels, 0], nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, proof: str) -> list[str]:
    """The proof of every node at the bottom of a block, given the proof of its top."""
    proofs = [proof]
    for level in range(levels - 1, -1, -1):
        below, at = [], 0
        while (level, at) in nodes:
            sibling = nodes.get((level, at ^ 1))
            side = LEFT if at % 2 else RIGHT
            below.append(f"{side + sibling if sibling else '='},{proofs[at // 2]}")
            at += 1
        proofs = below
    return proofs


def fold_proof(leaf: str, proof: str) -> str:
    """The root that a leaf and the siblings of its proof lead to."""
    def step(digest: str, sibling: str) -> str:
        return _sha(sibling[1:] + digest if sibling[0] == LEFT else digest + sibling[1:])

    return reduce(step, proof.split(",")[:-1], leaf)


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """:func:`fold_proof` for a column of leaves and one of proofs."""
    return pa.array(map(fold_proof, leaf.to_pylist(), proof.to_pylist()), pa.string())


def sibling_digests(proof: Column) -> Column:
    """The digests of a proof, one after another from the leaf to the root."""
    return F.regexp_replace(proof, "[^0-9a-f]", "")


def place_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``pos``, their place in their ``tree`` from 0 on, and ``n``, its size.

    Rows are sorted across all tasks; only one count for each tree and task is ordered in one place.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = cut(ranged.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before, n = F.coalesce(F.sum("size").over(earlier), F.lit(0)), F.sum("size").over(Window.partitionBy("tree"))
    parts = cut(parts.select("tree", "part", (before - F.col("first")).alias("shift"), n.alias("n")))
    return join_counted(ranged, parts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _top(height: int):
    def top(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by("pos")
        n = rows["n"][0].as_py()
        digest, _ = sweep_up(rows["digest"].to_pylist(), block_levels(n, height))
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "n": [-(-n // 2**height)], "digest": [digest]})

    return top


def _proofs(height: int):
    def proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
        rows = nodes.sort_by("pos")
        levels = block_levels(rows["n"][0].as_py(), height)
        _, inside = sweep_up(rows["digest"].to_pylist(), levels)
        return rows.append_column("proof", pa.array(sweep_down(inside, levels, above["proof"][0].as_py()), pa.string()))

    return proofs


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes that blocks start from, layer by layer; the last holds the root of every tree."""
    layers = [nodes]
    while len(layers) == 1 or not layers[-1].where("n > 1").isEmpty():
        below = layers[-1].select("tree", "pos", "n", "digest")
        layers.append(cut(below.groupBy("tree", F.shiftright("pos", height).alias("block")).applyInArrow(_top(height), NODE)))
    return layers


def _descend(layers: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """The nodes of the first layer with their ``proof``, from the proofs (``tree``, ``pos``, ``proof``) of the last."""
    for nodes in reversed(layers[:-1]):
        above = proofs.select("tree", F.col("pos").alias("block"), "proof").groupBy("tree", "block")
        schema = StructType([*nodes.schema.fields, StructField("proof", StringType())])
        found = nodes.groupBy("tree", F.shiftright("pos", height).alias("block")).cogroup(above).applyInArrow(_proofs(height), schema)
        proofs = found if nodes is layers[0] else cut(found)
    return proofs


def merkle_manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", carry: dict[str, Column] | None = None, height: int = HEIGHT) -> DataFrame:
    """Per row: ``id_col``, the columns of ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of a row, for instance from :func:`record_digest`. Rows with the same
    ``group_col`` (null is a group) form a tree in ascending order of id, null first and equal ids by
    digest; two neighbours at a time become the digest of their digests, a last one alone, until one
    remains. The groups' roots are joined likewise, by group in byte order with null first.
    ``proof`` lists the siblings from leaf to root, each with its side, or ``=`` where there is
    none. An empty table gives an empty result.
    """
    carried = carry or {}
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    given = F.struct(F.col(id_col).alias("id"), *[column.alias(f"c{i}") for i, column in enumerate(carried.values())])
    placed = cut(place_rows(rows.select(key.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), given.alias("given")), ["id", "digest"]))
    layers = _layers(placed, height)
    subroots = cut(place_rows(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]))
    upper = _layers(subroots, height)
    root = upper[-1].select("digest").first()
    of_groups = _descend(upper, upper[-1].select("tree", "pos", F.lit("").alias("proof")), height)
    of_groups = cut(of_groups.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", F.col("digest").alias("subroot")))
    found = join_counted(_descend(layers, of_groups, height), of_groups.select("tree", "subroot"), "tree")
    discard(*layers[1:], subroots, *upper[1:])
    names = [F.col(f"given.c{i}").alias(name) for i, name in enumerate(carried)]
    return found.select(F.col("given.id").alias(id_col), *names, F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof")
