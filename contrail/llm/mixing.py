"""Mixing sources to target weights: temperature, exponent search and block permutations.

Raising each source's share of the tokens to an exponent below one and normalising lifts small
sources. The exponent is found by bisection: the largest one whose mixture reaches a target
entropy, or the smallest one that repeats no source more often than a limit. The mixture is
then dealt out in blocks that each mirror it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_counted

CELLS = 1024  # parts of a source's permutation whose tokens are summed apart


@dataclass(frozen=True)
class Mixture:
    """What to aim for. Without a budget, every document is used at least once."""

    most_repeats: float = 2.0
    entropy: float | None = None  # of the source weights, in nats; replaces the repetition limit
    budget: int | None = None  # tokens of the whole mixture
    blocks: int = 64
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of words, a stand-in for tokens; at least one, so that every document costs something."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def _place(id_col: str, seed: int, *more: Column) -> Column:
    """A pseudo-random place in [0, 1) that depends only on the id and what else is given."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed), *more), 11) / F.lit(float(1 << 53))


def _sums(sources: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """For each exponent e, the sums of share^e and share^e * ln(share), in one pass."""
    grid = sources.select("share", F.explode(F.array(*[F.lit(e) for e in exponents])).alias("e"))
    power = F.pow("share", F.col("e"))
    rows = grid.groupBy("e").agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("s")).collect()
    return {r.e: (r.z, r.s) for r in rows}


def find_exponent(sources: DataFrame, goal: Mixture, rounds: int = 4, points: int = 31) -> float:
    """Bisect the exponent in [0, 1]; one pass over the sources settles five halvings.

    Equal weights (0) have the greatest entropy and repeat small sources most; the sources' own
    shares (1) repeat none. If even an end of the range misses the goal, that end is taken.
    """
    least, most, tokens = sources.agg(F.min("share"), F.max("share"), F.sum("tokens")).first()

    def too_flat(e: float, z: float, s: float) -> bool:
        if goal.entropy is not None:
            return math.log(z) - e * s / z >= goal.entropy
        repeats = (most / least) ** (1 - e) if goal.budget is None else least ** (e - 1) * goal.budget / (tokens * z)
        return repeats > goal.most_repeats

    low, high = 0.0, 1.0
    for _ in range(rounds):
        inner = [low + (high - low) * i / (points + 1) for i in range(1, points + 1)]
        sums = _sums(sources, inner)
        while inner:
            half = len(inner) // 2
            if too_flat(inner[half], *sums[inner[half]]):
                low, inner = inner[half], inner[half + 1 :]
            else:
                high, inner = inner[half], inner[:half]
    return low if goal.entropy is not None else high


def plan_sources(docs: DataFrame, goal: Mixture, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Per source: ``weight``, ``passes`` (full ones) and ``until``, the place where a last, partial pass ends."""
    sized = docs.select(_source(source_col).alias("source"), _place(id_col, goal.seed).alias("place"), word_count(F.col(text_col)).alias("tokens"))
    sized = cut(sized.withColumn("cell", F.floor(F.col("place") * CELLS)))
    cells = cut(sized.groupBy("source", "cell").agg(F.sum("tokens").alias("tokens")))
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    sources = cut(cells.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("share", F.col("tokens") / F.lit(everything)))
    if sources.isEmpty():
        return sources.select("source", *[F.lit(0.0).alias(c) for c in ("weight", "passes", "until")])
    exponent = find_exponent(sources, goal)
    z = _sums(sources, [exponent])[exponent][0]
    largest = sources.agg(F.max("share")).first()[0]
    budget = goal.budget if goal.budget is not None else everything * z * largest ** (1 - exponent)
    weight = F.pow("share", F.lit(exponent)) / F.lit(z)
    passes = F.round(weight * F.lit(float(budget)) / F.col("tokens"), 9)  # the largest source gets exactly one
    quotas = cut(sources.select("source", weight.alias("weight"), F.floor(passes).alias("passes"), ((passes - F.floor(passes)) * F.col("tokens")).alias("rest")))
    # The partial pass ends in one cell of each source; only that cell is ordered by document.
    order = Window.partitionBy("source").orderBy("cell")
    sums = cells.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    last = sums.join(quotas.select("source", "rest"), "source").where("before < rest and rest <= before + tokens")
    inside = join_counted(sized, cut(last.select("source", "cell", "before", "rest")), ["source", "cell"])
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("place")) - F.col("tokens")
    ends = inside.withColumn("reached", reached).where("reached < rest").groupBy("source").agg(F.max("place").alias("until"))
    return cut(quotas.join(ends, "source", "left").select("source", "weight", "passes", F.coalesce("until", F.lit(-1.0)).alias("until")))


def _source(source_col: str) -> Column:
    return F.coalesce(F.col(source_col).cast("string"), F.lit(""))


def _dealt(docs: DataFrame, goal: Mixture, id_col: str, text_col: str, source_col: str, kept: Column) -> DataFrame:
    plan = plan_sources(docs, goal, id_col, text_col, source_col)
    rows = docs.select(kept.alias("doc"), F.col(id_col).alias("id"), _source(source_col).alias("source"), _place(id_col, goal.seed).alias("place"))
    copies = F.col("passes").cast("int") + (F.col("place") <= F.col("until")).cast("int")
    rows = join_counted(rows, plan, "source").withColumn("copies", copies).where("copies > 0")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def mixed_order(docs: DataFrame, goal: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The order of training: ``id_col``, ``source``, ``copy``, ``weight``, ``block``, ``position``.

    One row per use of a document. Each block holds the sources in their target weights, and
    ``position`` orders it. Every pass over a source has its own permutation. A null source
    counts as the source ''; a null or empty text costs one token; rows that repeat an id are
    used equally often. An empty table gives an empty order.
    """
    dealt = _dealt(docs, goal, id_col, text_col, source_col, F.lit(None))
    own = _place("id", goal.seed, F.col("copy"))
    partial = F.col("copy") > F.col("passes")
    total = F.col("passes") + F.greatest("until", F.lit(0.0))
    at = (F.col("copy") - 1 + F.when(partial, F.col("place")).otherwise(own)) / total
    block = F.least(F.floor(at * goal.blocks), F.lit(goal.blocks - 1)).cast("int")
    return dealt.select(F.col("id").alias(id_col), "source", "copy", "weight", block.alias("block"), F.xxhash64("id", "copy", F.lit(goal.seed)).alias("position"))


def mix_documents(docs: DataFrame, goal: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents with all their columns, each repeated as often as the mixture uses it."""
    return _dealt(docs, goal, id_col, text_col, source_col, F.struct(*docs.columns)).select("doc.*")
