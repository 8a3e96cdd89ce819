"""Secrets in texts: labelled and well-formed ones alone, weak ones only with their counterpart.

A labelled value, an access key id or a long hexadecimal run is reported wherever it stands.
Account names, endpoints and unlabelled mixed strings are harmless by themselves; they are
reported when a part that completes them (an identifier or endpoint for a secret, a secret for
an identifier or endpoint) starts within ``reach`` characters in the same text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_keys


@dataclass(frozen=True)
class Kind:
    """One kind of part. ``value`` is the group whose length must reach ``least``."""

    name: str
    pattern: str
    least: int
    role: str  # "secret" or "access": parts of different roles complete each other
    weak: bool = False
    value: int = 0


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, "secret", value=2),
    Kind("access", r"AKIA[A-Z0-9]+", 20, "access"),
    Kind("hex", r"[0-9a-f]{24,}", 24, "secret"),
    Kind("account", r"""(?i:\b(user|username|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 3, "access", True, 2),
    Kind("endpoint", r"""(?i:\b(https?|jdbc:[a-z0-9]+|postgres|mysql|mongodb|redis|amqp))://[^\x00-\x20"'<>]+""", 10, "access", True),
    Kind("mixed", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}", 32, "secret", True),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The matches of a kind with the number of characters before each since the last match."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, 0)
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    rows = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    return F.when(text.rlike(kind.pattern), rows)


def find_parts(matches: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per part found: ``row``, number of its kind, start and end in characters (end exclusive).

    ``matches`` has a unique ``row`` and ``pieces``, the matches of every kind.
    """
    found = matches.select("row", F.posexplode("pieces").alias("kind", "of")).where("of is not null")
    rows = found.select("row", "kind", F.posexplode("of").alias("at", "piece"))
    before = Window.partitionBy("row", "kind").orderBy("at")
    size = F.length("piece.match")
    value = F.lit(None)
    for i, kind in enumerate(kinds):
        of_kind = F.length(F.regexp_extract("piece.match", kind.pattern, kind.value)) if kind.value else size
        value = F.when(F.col("kind") == i, of_kind >= kind.least).otherwise(value)
    end = F.sum(F.col("piece.gap") + size).over(before)
    return rows.select("row", "kind", (end - size).alias("start"), end.alias("end"), value.alias("long_enough")).where("long_enough").drop("long_enough")


def _is(kinds: tuple[Kind, ...], test) -> Column:
    return F.col("kind").isin([i for i, kind in enumerate(kinds) if test(kind)])


def linked_weak_parts(parts: DataFrame, reach: int, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The weak parts that overlap no strong one and have a complementary part within ``reach``.

    An interval join on cells of ``reach`` characters: each cell keeps only the first and last
    start of each role, so a part meets three rows however many parts its text holds.
    """
    role = F.when(_is(kinds, lambda k: k.role == "secret"), "secret").otherwise("access")
    strong = ~_is(kinds, lambda k: k.weak)
    ordered = Window.partitionBy("row").orderBy("start", "end", "kind")
    earlier = F.max(F.when(strong, F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(strong, F.col("start"))).over(ordered.rowsBetween(1, Window.unboundedFollowing))
    free = strong | ((F.coalesce(earlier, F.lit(-1)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end")))
    apart = parts.withColumn("free", free).where("free").drop("free").withColumn("cell", F.floor(F.col("start") / reach))
    cells = apart.groupBy("row", "cell", role.alias("role")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    other = F.when(role == "secret", "access").otherwise("secret")
    near = F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)]))
    weak = apart.where(~strong).withColumn("role", other).withColumn("cell", near)
    within = (F.col("first") <= F.col("start") + reach) & (F.col("last") >= F.col("start") - reach)
    return weak.join(cells, ["row", "cell", "role"]).where(within).select("row", "kind", "start", "end").distinct()


def _listing(spans: Column, names: Column) -> Column:
    spelled = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(spelled, ",")


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Per document: ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``base_spans``, ``spans``.

    Spans read ``kind:start:end`` in characters, ordered by start and then kind; ``base_spans``
    has the parts reported alone, ``spans`` also the linked weak ones. A null or empty text has
    none. Ids may be null or repeated; each row gets the spans of its own text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = F.array(*[_pieces(text, kind) for kind in KINDS]).alias("pieces")
    # the numbers of the rows are stored, so a task that runs again cannot change them
    matches = cut(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), pieces))
    parts = cut(find_parts(matches))
    weak = _is(KINDS, lambda kind: kind.weak)
    shown = parts.where(~weak).union(linked_weak_parts(parts, reach))
    span = F.struct("start", "kind", "end")
    count = lambda name: F.count(F.when(_is(KINDS, lambda kind: kind.name == name), 1)).alias(f"n_{name}")
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    lists = shown.groupBy("row").agg(
        *[count(name) for name in ("assign", "access", "hex")],
        _listing(F.collect_list(F.when(~weak, span)), names).alias("base_spans"), _listing(F.collect_list(span), names).alias("spans"),
    )
    joined = join_keys(matches.select("row", "id"), lists, "row", "left")
    zero = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_assign", "n_access", "n_hex")]
    return joined.select(F.col("id").alias(id_col), *zero, *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])
