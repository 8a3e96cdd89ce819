"""What customers complain about, by the words of their posts: telling words and themes.

Complaints are judgments labelled 'negative' that give a reason. Reasons are a short list that the
crowd chooses from, so a row may hold one value for each; posts and words are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.relational import mode_per_group
from contrail.operators.sentiment import tokenize
from contrail.operators.stored import cut, discard, laid_out

# Distances closer than this are equal; squares below SAME are rounding errors of equal points.
TIE, SAME = 1e-9, 1e-14
FEW_WORDS = 200_000  # centres over no more words are sent to every task


def _complaints(j: DataFrame) -> DataFrame:
    given = (F.col("airline_sentiment") == "negative") & F.col("negativereason").isNotNull() & F.col("unit_id").isNotNull()
    return j.where(given)


def _words(complaints: DataFrame) -> DataFrame:
    """The distinct words of each post."""
    return tokenize(complaints.select("unit_id", "text").distinct(), "unit_id").select("unit_id", "word").distinct()


def _surprise(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio; an empty cell has none."""
    observed, row, column, total = (c.cast("double") for c in (observed, row, column, total))
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def distinctive_reason_words(j: DataFrame, top: int = 20) -> DataFrame:
    """The words that are most clearly commoner in posts of one complaint reason than in all complaints.

    ``score`` is the log-likelihood ratio of the table "has the reason" by "has the word", over posts.
    Each post's words are counted once for each of its reasons and once for all posts, in one aggregate.
    """
    complaints = _complaints(j)
    reasons = complaints.select("unit_id", "negativereason").distinct()
    sizes = reasons.groupBy("negativereason").agg(F.count(F.lit(1)).alias("n_reason"))
    n = F.lit(complaints.select("unit_id").distinct().count())
    of_post = reasons.groupBy("unit_id").agg(F.collect_set("negativereason").alias("reasons"))
    each = F.explode(F.concat("reasons", F.array(F.lit(None).cast("string")))).alias("negativereason")
    counts = cut(_words(complaints).join(of_post, "unit_id").select("word", each).groupBy("negativereason", "word").agg(F.count(F.lit(1)).alias("n_posts")))
    overall = counts.where("negativereason is null").select("word", F.col("n_posts").alias("n_posts_all"))
    pairs = counts.where("negativereason is not null").join(overall, "word").join(sizes, "negativereason")
    both, word, reason = F.col("n_posts"), F.col("n_posts_all"), F.col("n_reason")
    exact = lambda c: c.cast("decimal(19,0)")
    score = 2 * (_surprise(both, reason, word, n) + _surprise(reason - both, reason, n - word, n)
                 + _surprise(word - both, n - reason, word, n) + _surprise(n - reason - word + both, n - reason, n - word, n))
    scored = pairs.where(exact(both) * exact(n) > exact(word) * exact(reason)).withColumn("score", F.round(score, 6))
    place = F.row_number().over(Window.partitionBy("negativereason").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select(
        "negativereason", "rank", "word", "n_posts", "n_posts_all", "score")


def _vectors(words: DataFrame, n_posts: int) -> DataFrame:
    """Each post's words weighted by their rarity, as a vector of length 1; words of every post weigh nothing."""
    rarity = words.groupBy("word").agg(F.log(F.lit(float(n_posts)) / F.count(F.lit(1))).alias("weight")).where("weight > 0")
    weighted = words.join(rarity, "word")
    lengths = weighted.groupBy("unit_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, "unit_id").select("unit_id", "word", (F.col("weight") / F.col("length")).alias("weight"))


def _centres(vectors: DataFrame, themes: DataFrame, k: int, last: DataFrame | None) -> DataFrame:
    """The mean vector of each theme's posts: one row per word, one column per theme. A theme without posts keeps its last one."""
    sizes = {row.theme: row["count"] for row in themes.groupBy("theme").count().collect()}
    means = [(F.coalesce(F.sum(F.when(F.col("theme") == i, F.col("weight"))), F.lit(0.0)) / sizes.get(i, 1)).alias(f"c{i}") for i in range(k)]
    centres = vectors.join(themes, "unit_id").groupBy("word").agg(*means)
    if last is None or len(sizes) == k:
        return centres
    kept = last.select("word", *[F.col(f"c{i}").alias(f"last{i}") for i in range(k)])
    return centres.join(kept, "word").select("word", *[F.col(f"c{i}" if i in sizes else f"last{i}").alias(f"c{i}") for i in range(k)])


def _nearest(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """The theme whose centre is nearest to each post; ties go to the first."""
    squares = centres.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{i}")) for i in range(k)]).first()
    here = F.broadcast(centres) if centres.count() <= FEW_WORDS else centres
    shared = vectors.join(here, "word").groupBy("unit_id").agg(*[F.sum(F.col("weight") * F.col(f"c{i}")).alias(f"c{i}") for i in range(k)])
    apart = [1 + F.lit(squares[i]) - 2 * F.col(f"c{i}") for i in range(k)]
    distances = F.array(*[F.when(square > SAME, F.sqrt(square)).otherwise(0.0) for square in apart])
    near = shared.select("unit_id", distances.alias("distances")).withColumn("least", F.array_min("distances"))
    first = F.array_position(F.transform("distances", lambda d: d - F.col("least") < TIE), True) - 1
    return near.select("unit_id", first.cast("int").alias("theme"))


def complaint_themes(j: DataFrame, rounds: int = 10) -> DataFrame:
    """Regroup complaint posts by their wording, starting from the reasons that the crowd gave them.

    K-means over the posts' words, weighted by rarity. ``theme`` is the reason whose group a post ends
    up in; where it differs from ``start_reason``, the post reads like complaints of another kind.
    Posts without a telling word are left out. Ties go to the smallest reason.

    Posts stay as rows of (post, word, weight), laid out by post once. A round joins them with the
    themes by post and with the centres by word. Unless there are very many words, it moves only
    sums for each word and one row for each post.
    """
    complaints = _complaints(j)
    vectors = cut(_vectors(cut(_words(complaints)), complaints.select("unit_id").distinct().count()))
    given = complaints.select("judgment_id", "unit_id", "negativereason").distinct().groupBy("unit_id", "negativereason").count()
    start = mode_per_group(given, "unit_id", "negativereason", name="start_reason").select("unit_id", "start_reason")
    start = cut(start.join(vectors.select("unit_id").distinct(), "unit_id"))
    reasons = [row.start_reason for row in start.select("start_reason").distinct().orderBy("start_reason").collect()]
    if not reasons:
        return start.withColumn("theme", F.col("start_reason"))
    names = F.array(*[F.lit(reason) for reason in reasons])
    themes, centres = start.select("unit_id", (F.array_position(names, F.col("start_reason")) - 1).cast("int").alias("theme")), None
    by_post, themes = laid_out(vectors, "unit_id"), laid_out(themes, "unit_id")
    for _ in range(rounds):
        last_centres, centres = centres, cut(_centres(by_post, themes, len(reasons), centres))
        themes.unpersist()
        discard(*([last_centres] if last_centres is not None else []))
        themes = laid_out(_nearest(by_post, centres, len(reasons)), "unit_id")
    found = cut(themes)
    for table in (by_post, themes):
        table.unpersist()
    return start.join(found, "unit_id").select("unit_id", "start_reason", F.element_at(names, F.col("theme") + 1).alias("theme"))
