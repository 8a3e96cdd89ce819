"""Crowd analytics: annotator accuracy on gold questions and per-post majority labels.

Rows that share a ``judgment_id`` are copies of one judgment that arrived twice; these
reports count each judgment once. The copies are dropped with a distinct over the few
columns a report needs, which Spark deduplicates map-side before shuffling on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.numeric import decimal_mean_half_up, ratio_half_up
from contrail.operators.relational import median_of_counts, mode_per_group
from contrail.operators.stored import cut
from contrail.plans.reports import SENTIMENT_LABELS, utc_day
from contrail.schema import TRUST_TYPE

# Sums of trust scores: the stored trust type widened to the largest exact precision.
SUM_TRUST = T.DecimalType(38, 15)


def worker_gold_accuracy(j: DataFrame) -> DataFrame:
    """Each worker's accuracy on gold questions; a gold label may list several accepted answers.

    The accepted answers of a row are its gold label split at newlines; a missing worker
    label never matches.
    """
    gold = (j.where(F.col("airline_sentiment_gold").isNotNull())
            .select("judgment_id", "worker_id", "airline_sentiment", "airline_sentiment_gold").distinct())
    correct = F.coalesce(F.array_contains(F.split(F.col("airline_sentiment_gold"), "\n"),
                                          F.col("airline_sentiment")), F.lit(False))
    return (gold.groupBy("worker_id")
            .agg(F.count(F.lit(1)).alias("n_gold"), F.count(F.when(correct, F.lit(1))).alias("n_correct"))
            .select("worker_id", "n_gold", "n_correct", (F.col("n_correct") / F.col("n_gold")).alias("accuracy"))
            .orderBy("worker_id"))


def post_majority_sentiment(j: DataFrame) -> DataFrame:
    """Per post, the label most of its judgments give (ties to the smallest) and its share.

    Counting is per (post, label) after dropping copies, so a hot post is combined map-side
    like any other; one more aggregate per post takes the total and the label with the
    largest count (the minimum of (-count, label)), with no join back. A missing post id is a
    post of its own. Rows come in no order.
    """
    labelled = (j.where(F.col("airline_sentiment").isNotNull())
                .select("judgment_id", "unit_id", F.col("airline_sentiment").alias("label")).distinct())
    counts = labelled.groupBy("unit_id", "label").agg(F.count(F.lit(1)).alias("count"))
    per_post = counts.groupBy("unit_id").agg(
        F.sum("count").cast("long").alias("n_judgments"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("label").alias("label"))).alias("_best"))
    return (per_post.select("unit_id", "n_judgments", F.col("_best.label").alias("label"),
                            ((-F.col("_best.neg")) / F.col("n_judgments")).cast("double").alias("label_share")))


def worker_majority_agreement(j: DataFrame) -> DataFrame:
    """Per work channel, how often a judgment agrees with its post's majority label.

    Judgments are counted once per ``judgment_id``; rows without a label are left out, and the
    majority label is that of :func:`post_majority_sentiment` (ties to the smallest label).
    Counts are aggregated per (post, label, channel) before the majority label is joined, so
    the join sees a few rows per post however many judgments a hot post has.
    """
    labelled = (j.where(F.col("airline_sentiment").isNotNull())
                .select("judgment_id", "unit_id", F.col("_channel").alias("channel"),
                        F.col("airline_sentiment").alias("label")).distinct())
    per_channel = labelled.groupBy("unit_id", "label", "channel").agg(F.count(F.lit(1)).alias("n"))
    per_label = per_channel.groupBy("unit_id", "label").agg(F.sum("n").alias("count"))
    majority = mode_per_group(per_label, "unit_id", "label", name="majority").select("unit_id", "majority")
    joined = per_channel.join(majority, "unit_id")
    return (joined.groupBy("channel")
            .agg(F.sum("n").cast("long").alias("n_judgments"),
                 F.sum(F.when(F.col("label") == F.col("majority"), F.col("n")).otherwise(0)).cast("long")
                 .alias("n_agree"))
            .select("channel", "n_judgments", "n_agree",
                    (F.col("n_agree") / F.col("n_judgments")).cast("double").alias("agreement"))
            .orderBy(F.col("channel").asc_nulls_last()))


def trust_weighted_post_label(j: DataFrame) -> DataFrame:
    """Per post, the label whose judgments carry the largest sum of worker trust.

    The trust-weighted counterpart of :func:`post_majority_sentiment`: each judgment (copies
    counted once) adds its worker's trust to its label, a missing trust adds nothing, and ties
    go to the smallest label. ``label_trust`` is the winner's sum, ``total_trust`` the post's,
    both exact decimals; ``trust_share`` is their ratio, missing when the post carries no trust.
    Sums run per (post, label) map-side first; one more aggregate per post takes the totals
    and the winner together, with no join back. A missing post id is a post of its own.
    """
    labelled = (j.where(F.col("airline_sentiment").isNotNull())
                .select("judgment_id", "unit_id", F.col("airline_sentiment").alias("label"), "_trust").distinct())
    sums = labelled.groupBy("unit_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_trust"), F.lit(0).cast(SUM_TRUST)).alias("label_trust"))
    per_post = sums.groupBy("unit_id").agg(
        F.sum("n").cast("long").alias("n_judgments"), F.sum("label_trust").alias("total_trust"),
        F.min(F.struct((-F.col("label_trust")).alias("neg"), F.col("label").alias("label"))).alias("_best"))
    label_trust = (-F.col("_best.neg")).cast(SUM_TRUST)
    share = F.when(F.col("total_trust") != 0, label_trust.cast("double") / F.col("total_trust").cast("double"))
    return (per_post.select("unit_id", "n_judgments", F.col("_best.label").alias("label"), label_trust.alias("label_trust"),
                            F.col("total_trust").cast(SUM_TRUST).alias("total_trust"), share.alias("trust_share")))


def annotator_agreement(j: DataFrame) -> DataFrame:
    """Krippendorff's alpha of the workers' labels per airline: 1 is full agreement, 0 is chance.

    Copies of a judgment count once, only the three exact labels count, and only posts with two
    or more judgments. Disagreeing pairs follow from label counts, so no pairs are formed.
    ``alpha`` is missing where no two judgments could disagree.
    """
    label = F.col("airline_sentiment")
    labelled = j.where(label.isin(*SENTIMENT_LABELS)).select("judgment_id", "airline", "unit_id", "airline_sentiment").distinct()
    counts = [F.count(F.when(label == name, 1)).alias(name) for name in SENTIMENT_LABELS]
    posts = labelled.groupBy("airline", "unit_id").agg(F.count("*").alias("m"), *counts)
    different = lambda total: total * total - sum(F.col(name) * F.col(name) for name in SENTIMENT_LABELS)
    shared = F.col("m") > 1
    apart = F.sum(F.when(shared, different(F.col("m")) / (F.col("m") - 1))).alias("apart")
    sums = [F.coalesce(F.sum(F.when(shared, F.col(name))), F.lit(0)).alias(name) for name in SENTIMENT_LABELS]
    totals = posts.groupBy("airline").agg(F.count(F.when(shared, 1)).alias("n_posts"), apart, *sums)
    n = sum(F.col(name) for name in SENTIMENT_LABELS)
    expected = different(F.col("n_judgments")) / (F.col("n_judgments") - 1)
    alpha = F.when(different(F.col("n_judgments")) > 0, F.round(1 - F.col("apart") / expected, 6))
    return totals.withColumn("n_judgments", n).select("airline", "n_posts", "n_judgments", alpha.alias("alpha"))


def worker_trust_drift(j: DataFrame) -> DataFrame:
    """Each worker's mean trust and gold accuracy per UTC day, with the change since the last day that has one.

    Copies of a judgment count once, on the day it was made however late it arrived. Means and
    shares are exact and rounded half away from zero to 4 places, and changes are differences of
    the rounded values. Windows run over one row per worker and day.
    """
    gold = F.col("airline_sentiment_gold").isNotNull()
    day = utc_day(F.col("created_at")).alias("day")
    judged = j.select("judgment_id", "worker_id", day, "_trust", "airline_sentiment", "airline_sentiment_gold").distinct()
    right = gold & F.coalesce(F.array_contains(F.split("airline_sentiment_gold", "\n"), F.col("airline_sentiment")), F.lit(False))
    days = judged.groupBy("worker_id", "day").agg(
        F.count(F.lit(1)).alias("n_judgments"), F.sum("_trust").alias("trust"), F.count("_trust").alias("trusted"),
        F.count(F.when(gold, 1)).alias("n_gold"), F.count(F.when(right, 1)).alias("n_correct"))
    days = days.withColumn("mean_trust", decimal_mean_half_up(F.col("trust"), F.col("trusted"), TRUST_TYPE.scale, 4))
    days = days.withColumn("gold_accuracy", ratio_half_up(F.col("n_correct"), F.col("n_gold"), 4))
    earlier = Window.partitionBy("worker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    change = lambda name: (F.col(name) - F.last(name, ignorenulls=True).over(earlier)).cast("decimal(38,4)")
    return days.select("worker_id", "day", "n_judgments", "mean_trust", change("mean_trust").alias("trust_change"),
                       "n_gold", "n_correct", "gold_accuracy", change("gold_accuracy").alias("accuracy_change"))


def _gold_answer() -> tuple[Column, Column]:
    """Whether a judgment answers a gold question, and whether it gives an accepted answer."""
    gold = F.col("airline_sentiment_gold").isNotNull()
    accepted = F.array_contains(F.split("airline_sentiment_gold", "\n"), F.col("airline_sentiment"))
    return gold, gold & F.coalesce(accepted, F.lit(False))


def audit_gold_posts(j: DataFrame) -> DataFrame:
    """Gold posts whose gold label is doubtful: the workers it calls wrong are better than those it calls right.

    A worker's skill at a post is the share of right answers among all their answers to other gold
    posts. ``right_skill`` and ``wrong_skill`` are the means over the post's right and wrong answers,
    and ``suspect`` posts have the larger one on the wrong side. Copies of a judgment count once.
    Answers are counted per post, worker and label first, so the joins see few rows of a hot post.
    """
    gold, right = _gold_answer()
    answers = j.where(gold).select("judgment_id", "unit_id", "worker_id", "airline_sentiment", right.alias("right")).distinct()
    counts = cut(answers.groupBy("unit_id", "worker_id", "airline_sentiment", "right").agg(F.count(F.lit(1)).alias("n")))
    n_right = F.sum(F.when(F.col("right"), F.col("n")).otherwise(0))
    here = counts.groupBy("unit_id", "worker_id").agg(F.sum("n").alias("n_here"), n_right.alias("right_here"))
    workers = here.groupBy("worker_id").agg(F.sum("n_here").alias("n_all"), F.sum("right_here").alias("right_all"))
    others = F.col("n_all") - F.col("n_here")
    skill = F.when(others > 0, (F.col("right_all") - F.col("right_here")) / others)
    skilled = here.join(workers, "worker_id").withColumn("skill", skill).withColumn("wrong_here", F.col("n_here") - F.col("right_here"))
    mean = lambda n: F.sum(F.col("skill") * F.col(n)) / F.nullif(F.sum(F.when(F.col("skill").isNotNull(), F.col(n))), F.lit(0))
    posts = skilled.groupBy("unit_id").agg(
        F.sum("n_here").alias("n_answers"), F.sum("right_here").alias("n_correct"), mean("right_here").alias("right_skill"), mean("wrong_here").alias("wrong_skill"))
    wrong = counts.where(~F.col("right") & F.col("airline_sentiment").isNotNull()).groupBy("unit_id", "airline_sentiment").agg(F.sum("n").alias("count"))
    common = mode_per_group(wrong, "unit_id", "airline_sentiment", name="common_wrong_label").select("unit_id", "common_wrong_label")
    # sums of doubles differ in their last places with the order of rows
    suspect = F.coalesce(F.col("wrong_skill") > F.col("right_skill") + 1e-9, F.lit(False))
    return posts.join(common, "unit_id", "left").select(
        "unit_id", "n_answers", "n_correct", "right_skill", "wrong_skill", "common_wrong_label", suspect.alias("suspect"))


def _carried(rows: DataFrame, names: list[str]) -> DataFrame:
    """Replace each named column by its largest value in the row and all earlier ones of the same worker.

    The rows of a worker are ordered day by day, and only one value a day is carried on to later
    days, so no task orders all rows of a worker.
    """
    of_day = Window.partitionBy("worker_id", "day").orderBy("created_at", "judgment_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("worker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("worker_id", "day").agg(*[F.max(name).alias(name) for name in names])
    days = days.select("worker_id", "day", *[F.max(name).over(before).alias(f"_earlier_{name}") for name in names])
    rows = rows.withColumns({name: F.max(name).over(of_day) for name in names}).join(days, ["worker_id", "day"])
    return rows.withColumns({name: F.coalesce(name, f"_earlier_{name}") for name in names}).drop(*[f"_earlier_{name}" for name in names])


def worker_sessions(j: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each worker's judgments cut into sessions wherever more than ``pause_minutes`` lie between two.

    A short ``median_gap_seconds`` and a long run of the same label beside few right gold answers
    point to a worker who clicks through. The gap is missing for a single judgment; a missing
    label ends a run. Copies of a judgment count once, and late rows at the time they were made.
    """
    gold, right = _gold_answer()
    at, label = F.col("created_at"), F.col("airline_sentiment")
    rows = j.select("judgment_id", "worker_id", "created_at", utc_day(at).alias("day"), label, gold.alias("gold"), right.alias("right"))
    rows = cut(rows.distinct())
    # the judgment before each: within the day, or the last one of the worker's last day
    this = F.struct("created_at", "judgment_id", "airline_sentiment")
    last = rows.groupBy("worker_id", "day").agg(F.max(this).alias("_last"))
    last = last.select("worker_id", "day", F.lag("_last").over(Window.partitionBy("worker_id").orderBy("day")).alias("_before"))
    of_day = Window.partitionBy("worker_id", "day").orderBy("created_at", "judgment_id")
    rows = rows.withColumn("_previous", F.lag(this).over(of_day)).join(last, ["worker_id", "day"])
    rows = rows.withColumn("_previous", F.coalesce("_previous", "_before")).drop("_before")
    gap = F.unix_micros(at) - F.unix_micros("_previous.created_at")
    starts = F.coalesce(gap > pause_minutes * 60_000_000, F.lit(True))
    turns = starts | ~label.eqNullSafe(F.col("_previous.airline_sentiment"))
    rows = rows.withColumns({"gap": F.when(~starts, gap), "session_start": F.when(starts, at), "run": F.when(turns, F.struct("created_at", "judgment_id"))})
    rows = cut(_carried(cut(rows.drop("_previous")), ["session_start", "run"]))
    session = ["worker_id", "session_start"]
    runs = rows.groupBy(*session, "run").agg(
        F.max("created_at").alias("end"), F.count(F.lit(1)).alias("n"), F.count("airline_sentiment").alias("same"),
        F.count(F.when(F.col("gold"), 1)).alias("gold"), F.count(F.when(F.col("right"), 1)).alias("right"))
    sessions = runs.groupBy(*session).agg(
        F.max("end").alias("session_end"), F.sum("n").alias("n_judgments"), F.max("same").alias("longest_same_label"),
        F.sum("gold").alias("n_gold"), F.sum("right").alias("n_correct"))
    gaps = rows.where("gap is not null").groupBy(*session, "gap").agg(F.count(F.lit(1)).alias("count"))
    medians = median_of_counts(gaps, session, "gap").select(*session, (F.col("median") / 1_000_000).alias("median_gap_seconds"))
    return sessions.join(medians, session, "left").select(
        *session, "session_end", "n_judgments", "median_gap_seconds", "longest_same_label", "n_gold", "n_correct")


def one_row_per_judgment(j: DataFrame) -> DataFrame:
    """The judgments without copies: rows that share a ``judgment_id`` are exact copies, and one stays as it is.

    Copies are rare, so rows are shuffled first: a task then sorts its share of the ids, not all rows of a file split.
    """
    return j.repartition("judgment_id").dropDuplicates(["judgment_id"])
