"""Personal data in texts, and the words around it that give it away.

An address or number is found wherever it stands. Hiding it is not enough if a word beside it
occurs nowhere else: who knows the word knows the person. How much a term tells about a protected
entity is estimated from the corpus. With ``p`` the share of the documents with a term that have
the entity near it, and ``q`` the share of all documents with the entity, the term discloses
``log(p / q)`` of the ``log(1 / q)`` bits that the entity holds. A term that discloses too much is
replaced by its class if the class itself tells little enough, else removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_counted, join_keys

REACH = 60  # characters on either side in which a term counts as near
LETTER = r"[\p{L}\p{N}]"
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def passes_luhn(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the check digit of the others."""
    turned = F.reverse(digits)
    one = lambda i: F.substring(turned, i, 1)
    doubled = lambda i: F.translate(one(i), "0123456789", "0246813579")  # digit sums of twice each digit
    values = [F.coalesce((doubled(i) if i % 2 == 0 else one(i)).try_cast("int"), F.lit(0)) for i in range(1, 20)]
    return sum(values[1:], values[0]) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A kind of entity. ``starts`` lists characters after which no match can begin.

    A match begins there only where the last one ended. Other places in such a run lead to the same
    end as its start, so nothing is missed and long runs are read once.
    """

    name: str
    pattern: str
    starts: str = ""
    digits: tuple[int, int] | None = None

    @property
    def regex(self) -> str:
        return rf"(?:\G|(?<![{self.starts}])){self.pattern}" if self.starts else self.pattern

    def accepts(self, match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]", "")
        fits = F.length(digits).between(*self.digits) if self.digits else F.lit(True)
        if self.name == "ip":
            return match.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
        return F.when(fits, passes_luhn(digits)).otherwise(False) if self.name == "card" else fits


ENTITIES = (
    Kind("email", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "A-Za-z0-9._%+-"),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", digits=(12, 19)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", digits=(9, 15)),
)
#: Classes that a term can be generalised to, with what a term of each looks like.
CLASSES = {"number": r"^\p{N}+$", "name": r"^\p{Lu}", "word": "^"}
#: A text has terms of a class if this occurs in it.
IN_TEXT = {"number": rf"(?<!{LETTER})\p{{N}}+(?!{LETTER})", "name": rf"(?<!{LETTER})\p{{Lu}}", "word": rf"(?<!{LETTER})[\p{{L}}&&[^\p{{Lu}}]]"}
NAMES = (*(kind.name for kind in ENTITIES), *CLASSES, "removed")


def _pieces(text: Column, regex: str) -> Column:
    """The matches in a text, each with the number of characters since the last one and what stands beside it."""
    found, gaps = F.regexp_extract_all(text, F.lit(regex), 0), F.split(text, regex, -1)
    before, after = F.slice(gaps, 1, F.size(found)), F.slice(gaps, 2, F.size(found))
    beside = F.zip_with(before, after, lambda b, a: F.struct(F.length(b).alias("gap"), F.right(b, F.lit(REACH)).alias("before"), F.left(a, F.lit(REACH)).alias("after"), (F.length(a) > REACH).alias("more")))
    return F.when(text.rlike(regex), F.zip_with(found, beside, lambda match, b: F.struct(match.alias("match"), b.alias("beside"))))


def find_entities(marked: DataFrame) -> DataFrame:
    """One row per entity: ``row``, number of its ``kind``, place, ``entity`` (kind and value) and what stands beside it.

    ``marked`` has ``row`` and ``pieces``, the matches of every kind in :data:`ENTITIES`.
    """
    found = marked.select("row", F.posexplode("pieces").alias("kind", "of")).where("of is not null")
    found = found.select("row", "kind", F.posexplode("of").alias("at", "piece"))
    match = F.col("piece.match")
    end = F.sum(F.col("piece.beside.gap") + F.length(match)).over(Window.partitionBy("row", "kind").orderBy("at"))
    accepted, value = F.lit(False), F.lower(match)
    for i, kind in enumerate(ENTITIES):
        accepted = F.when(F.col("kind") == i, kind.accepts(match)).otherwise(accepted)
        value = F.when(F.col("kind") == i, F.regexp_replace(match, "[^0-9]", "")).otherwise(value) if kind.digits else value
    placed = found.select("row", "kind", (end - F.length(match)).alias("start"), end.alias("end"), F.concat_ws(":", "kind", value).alias("entity"), "piece.beside", accepted.alias("accepted"))
    return placed.where("accepted").drop("accepted")


def _terms(context: Column, start: Column, whole_first: Column, whole_last: Column) -> Column:
    """The words of a short stretch of text with their places; one that the stretch may have cut is left out."""
    parts = F.split(context, rf"(?<!{LETTER})(?={LETTER})", -1)
    word = lambda part, i: F.struct(
        F.regexp_extract(part, rf"^{LETTER}+", 0).alias("term"), (start + F.length(F.array_join(F.slice(parts, 1, i), ""))).alias("start"), i.alias("i"))
    uncut = lambda w: (w["term"] != "") & (whole_first | (w["i"] > 0)) & (whole_last | (w["i"] < F.size(parts) - 1))
    return F.filter(F.transform(parts, word), uncut)


def terms_beside(entities: DataFrame) -> DataFrame:
    """One row per entity and term near it that is no part of an entity: ``row``, ``entity``, ``term``, ``start``, ``end``."""
    before, after = F.col("beside.before"), F.col("beside.after")
    left = _terms(before, F.col("start") - F.length(before), F.col("beside.gap") <= REACH, F.lit(True))
    right = _terms(after, F.col("end"), F.lit(True), ~F.col("beside.more"))
    terms = entities.select("row", "entity", F.explode(F.concat(left, right)).alias("of"))
    terms = terms.select("row", "entity", "of.term", "of.start", (F.col("of.start") + F.length("of.term")).alias("end"))
    none = F.lit(None).cast("string")
    order, taken = Window.partitionBy("row").orderBy("start", "end"), F.col("entity").isNull()
    # an entity may reach into a term from before, or begin inside it
    reach = F.max(F.when(taken, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(taken, F.col("start"))).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    free = ~taken & (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    both = terms.unionByName(entities.select("row", none.alias("entity"), none.alias("term"), "start", "end"))
    return both.withColumn("free", free).where("free").drop("free")


def disclosure(together: Column, with_term: Column, with_entity: Column, documents: Column) -> Column:
    """The share of an entity's information that a term gives, from counts of documents; 0 if the entity has none."""
    holds = F.log(documents / with_entity)
    return F.when(holds > 0, F.log(together * documents / (with_term * with_entity)) / holds).otherwise(0.0)


def disclosing_terms(texts: DataFrame, near: DataFrame, most: float, least_documents: int) -> DataFrame:
    """Pairs ``entity``, ``term`` (lower case) that disclose ``most`` or more, with the ``kind`` of span for the term."""
    class_of = F.coalesce(*[F.when(F.col("term").rlike(look), F.lit(name)) for name, look in CLASSES.items()])
    near = near.select("row", "entity", F.lower("term").alias("term"), class_of.alias("class"))
    pairs = near.groupBy("entity", "term", "row").agg(F.min("class").alias("class")).groupBy("entity", "term")
    pairs = cut(pairs.agg(F.count("*").alias("together"), F.min("class").alias("class")).where(F.col("together") >= least_documents))
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), rf"[^\p{{L}}\p{{N}}]+"))).alias("term"))
    terms = join_counted(words, cut(pairs.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("with_term"))
    totals = texts.agg(F.count("*").alias("documents"), *[F.count(F.when(F.col("text").rlike(look), 1)).alias(name) for name, look in IN_TEXT.items()]).first()
    documents = F.lit(totals.documents)
    entities = near.groupBy("entity", "row").agg(F.count("*")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    by_class = near.select("entity", "class", "row").distinct().groupBy("entity", "class").agg(F.count("*").alias("class_together"))
    scored = join_keys(join_keys(pairs, terms, "term"), entities, "entity").join(by_class, ["entity", "class"])
    told = disclosure(F.col("together"), F.greatest("with_term", "together"), F.col("with_entity"), documents)
    with_class = F.coalesce(*[F.when(F.col("class") == name, F.lit(max(totals[name], 1))) for name in CLASSES])
    class_told = disclosure(F.col("class_together"), F.greatest(with_class, "class_together"), F.col("with_entity"), documents)
    name = F.when(class_told < most, F.col("class")).otherwise("removed")
    return scored.where(told >= most).select("entity", "term", F.array_position(F.array(*map(F.lit, NAMES)), name).cast("int").alias("place"))


def _listing(spans: Column) -> Column:
    spelled = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, NAMES)), s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(spelled, ",")


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.array(*[_pieces(text, kind.regex) for kind in ENTITIES]).alias("pieces"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: float = 0.9, least_documents: int = 2) -> DataFrame:
    """Per row: ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans``, ``spans`` and ``found``.

    Spans read ``kind:start:end`` in characters, ordered by start and then as in :data:`NAMES`.
    ``base_spans`` has the entities, ``spans`` also the terms near them that disclose at least
    ``most`` of one: under the name of the class that can stand for them, or as ``removed``.
    ``found`` has the same as an array. A pair must occur in ``least_documents`` documents, since
    one is no estimate. A null or empty text has no spans; rows that repeat an id each get their own.
    """
    marked = cut(_marked(docs, id_col, text_col))
    entities = cut(find_entities(marked))
    near = cut(terms_beside(entities))
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    telling = cut(disclosing_terms(texts, near, most, least_documents))
    hidden = join_counted(near.withColumn("term", F.lower("term")), telling, ["entity", "term"]).groupBy("row", "start", "end").agg((F.max("place") - 1).alias("kind"))
    spans = entities.select("row", "kind", "start", "end").unionByName(hidden)
    span, base = F.struct("start", "kind", "end"), F.col("kind") < len(ENTITIES)
    counts = [F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{kind.name}") for i, kind in enumerate(ENTITIES)]
    lists = spans.groupBy("row").agg(*counts, F.collect_list(F.when(base, span)).alias("base"), F.array_sort(F.collect_list(span)).alias("found"))
    joined = join_keys(marked.select("row", "id"), lists, "row", "left")
    numbers = [F.coalesce(f"n_{kind.name}", F.lit(0).cast("long")).alias(f"n_{kind.name}") for kind in ENTITIES]
    texts_of = [F.coalesce(_listing(F.col(c)), F.lit("")).alias(name) for c, name in (("base", "base_spans"), ("found", "spans"))]
    return joined.select(F.col("id").alias(id_col), *numbers, *texts_of, "found")


def sanitised_text(text: Column, found: Column) -> Column:
    """A text with each span of ``found`` replaced by its kind in brackets, or left out if it is ``removed``."""
    label = lambda s: F.when(s["kind"] == len(NAMES) - 1, "").otherwise(F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, NAMES)), s["kind"] + 1), F.lit("]")))
    start = F.struct(F.lit(0).cast("long").alias("done"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        # a span that begins inside the last one only extends it
        apart = s["start"] >= state["done"]
        between = F.substring(text, (state["done"] + 1).cast("int"), (s["start"] - state["done"]).cast("int"))
        parts = F.when(apart, F.concat(state["parts"], F.array(between, label(s)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["done"], s["end"]).alias("done"), parts.alias("parts"))

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["done"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, add, finish)).otherwise(text)
