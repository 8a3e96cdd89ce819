"""Dashboard reports over the stored judgments table.

Each report takes the judgments DataFrame and returns a lazy DataFrame. Counting is over
rows as stored: nothing is deduplicated, so a row that arrived twice counts twice. Labels
and keys are compared exactly as stored unless a report says otherwise; sorting always
states where missing values go and breaks ties by the group key.

Every report aggregates first (Spark combines counts map-side, so a hot airline, country or
post costs one partial row per task) and applies windows, joins and sorts only to the small
aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.numeric import decimal_mean_half_up, percent_half_up, round_half_up
from contrail.functions.text import DELAY_KEYWORDS, mentions_any, strip_outer_whitespace
from contrail.operators.relational import (
    approx_median_by,
    count_by,
    distinct_values,
    median_of_counts,
    mode_per_group,
    pivot_counts,
    sort_by_measure,
    table_shape,
    top_k_per_group,
)
from contrail.operators.stored import cut
from contrail.schema import TRUST_TYPE

NEGATIVE = "negative"
SENTIMENT_LABELS = ("negative", "neutral", "positive")
# Country values that stand for "not known" in the worker country column.
COUNTRY_PLACEHOLDERS = ("unknown", "country")


def _negative(j: DataFrame) -> DataFrame:
    return j.where(F.col("airline_sentiment") == NEGATIVE)


def _mentioning(j: DataFrame, columns: Sequence[str], keywords: Sequence[str] = DELAY_KEYWORDS,
                whole_words: bool = False) -> DataFrame:
    """The listed columns of the judgments whose text mentions a keyword.

    The test runs on the scan's own tasks: it costs about as much per row as moving the row,
    so spreading a small scan over more cores first measured slower.
    """
    return j.where(mentions_any(F.col("text"), keywords, whole_words)).select(*columns)


# --- delay mentions -------------------------------------------------------------------

def delay_mention_rows(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS, whole_words: bool = False) -> DataFrame:
    """The judgments whose text mentions a delay keyword (substring, case ignored)."""
    return _mentioning(j, ["judgment_id", "airline", "_country", "text"], keywords, whole_words)


def delay_mentions_by_airline(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS,
                              whole_words: bool = False) -> DataFrame:
    """Matching judgments per airline, largest first, then airline with missing last."""
    m = _mentioning(j, ["airline"], keywords, whole_words)
    return sort_by_measure(count_by(m, "airline"), "count", "airline")


def delay_mentions_whole_words(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS) -> DataFrame:
    """As :func:`delay_mentions_by_airline`, with keywords matching only as whole words."""
    return delay_mentions_by_airline(j, keywords, whole_words=True)


def delay_mentions_by_location(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS) -> DataFrame:
    """Matching judgments per raw worker country (placeholders and missing kept), largest first."""
    m = _mentioning(j, ["_country"], keywords).select(F.col("_country").alias("location"))
    return sort_by_measure(count_by(m, "location"), "count", "location")


def delay_mentions_total(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS) -> DataFrame:
    """One row: the number of matching judgments, 0 when none."""
    m = _mentioning(j, ["airline"], keywords)
    return m.agg(F.count(F.lit(1)).alias("total_delays"))


def delay_page(j: DataFrame, keywords: Sequence[str] = DELAY_KEYWORDS) -> DataFrame:
    """The delay page in long form: per-airline, per-location and total counts from one scan.

    One grouping-sets aggregate computes all three; ``grouping_id`` tells a missing airline
    or country apart from the rolled-up total. A constant zero total is merged in after the
    aggregate, so the total row exists even when nothing matches, without a second scan.
    """
    m = _mentioning(j, ["airline", "_country"], keywords)
    sets = (m.groupingSets([["airline"], ["_country"], []], "airline", "_country")
            .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")))
    zero_total = m.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("airline"), F.lit(None).cast("string").alias("_country"),
        F.lit(0).cast("long").alias("count"), F.lit(3).cast("long").alias("_gid"))
    merged = sets.unionByName(zero_total).groupBy("_gid", "airline", "_country").agg(F.sum("count").alias("count"))
    # grouping_id bits: airline is the high bit, _country the low bit (1 = not grouped).
    section = (F.when(F.col("_gid") == 1, F.lit("airline")).when(F.col("_gid") == 2, F.lit("location"))
               .otherwise(F.lit("total")))
    label = F.when(F.col("_gid") == 1, F.col("airline")).when(F.col("_gid") == 2, F.col("_country"))
    out = merged.select(section.alias("section"), label.alias("label"), F.col("count").cast("long").alias("count"))
    order = F.when(F.col("section") == "airline", 0).when(F.col("section") == "location", 1).otherwise(2)
    return out.orderBy(order, F.col("count").desc(), F.col("label").asc_nulls_last())


# --- complaint reasons ------------------------------------------------------------------

def top_negative_reasons(j: DataFrame, k: int = 5) -> DataFrame:
    """Top-k reasons per airline among negative judgments with a reason; ties kept."""
    return top_reasons_from_counts(count_by(_negative(j).where(F.col("negativereason").isNotNull()), ["airline", "negativereason"]), k)


def top_reasons_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k reasons per airline from judgments per (airline, negativereason); ties kept."""
    ranked = top_k_per_group(counts, "airline", "negativereason", k)
    return ranked.orderBy(F.col("airline").asc_nulls_last(), "rank", F.col("negativereason").asc()).select(
        "airline", "negativereason", F.col("count").alias("reason_count"))


def negative_reason_distribution(j: DataFrame) -> DataFrame:
    """Judgments per non-missing reason, whatever the sentiment, largest first."""
    counts = count_by(j.where(F.col("negativereason").isNotNull())
                      .select(F.col("negativereason").alias("reason")), "reason")
    return sort_by_measure(counts, "count", "reason")


def _country_reason_counts(j: DataFrame) -> DataFrame:
    """Negative judgments per (raw country, reason), for countries present and not 'unknown'."""
    neg = _negative(j).where(F.col("_country").isNotNull() & (F.col("_country") != "unknown"))
    return count_by(neg, ["_country", "negativereason"])


def top_reason_per_country(j: DataFrame) -> DataFrame:
    """Per raw country, the commonest reason of negative judgments; a missing reason may win."""
    top = mode_per_group(_country_reason_counts(j), "_country", "negativereason", name="top_reason")
    return top.select(F.col("_country").alias("country"), "top_reason",
                      F.col("count").alias("reason_count")).orderBy(F.col("country").asc_nulls_last())


def country_complaints_from_counts(reason_counts: DataFrame) -> DataFrame:
    """The country complaint table from negative counts per (raw country, reason).

    Counts group by the raw country and show it trimmed of outer spaces, so ' USA' and 'USA'
    are two rows both shown 'USA'; each row takes the top reason of the raw country equal to
    its trimmed label. The share is of the total over the kept countries.
    """
    # Placeholders are left out of the sum, not filtered before it, so that both uses share one scan.
    counted = F.when(~F.col("_country").isin(*COUNTRY_PLACEHOLDERS), F.col("count"))
    per_country = (reason_counts.groupBy("_country").agg(F.sum(counted).cast("long").alias("complaint_count"))
                   .where(F.col("complaint_count").isNotNull()))
    total = per_country.agg(F.sum("complaint_count")).scalar()
    top = mode_per_group(reason_counts, "_country", "negativereason", name="top_reason").select(
        F.col("_country").alias("_raw"), "top_reason")
    labelled = per_country.select(F.trim(F.col("_country")).alias("country"), "complaint_count")
    joined = labelled.join(top, labelled["country"] == top["_raw"], "left")
    return joined.select(
        "country", "complaint_count",
        percent_half_up(F.col("complaint_count"), total).alias("percentage_of_total"),
        F.coalesce(F.col("top_reason"), F.lit("N/A")).alias("top_complaint_reason"),
    ).orderBy(F.col("complaint_count").desc(), F.col("country").asc_nulls_last(),
              F.col("top_complaint_reason").asc())


def country_complaints(j: DataFrame) -> DataFrame:
    """Negative judgments per worker country, share of the total and the commonest reason."""
    return country_complaints_from_counts(_country_reason_counts(j))


def country_complaints_normalized(j: DataFrame) -> DataFrame:
    """Country complaints with codes trimmed of outer whitespace and upper-cased before grouping."""
    key = F.upper(strip_outer_whitespace(F.col("_country")))
    neg = _negative(j).select(key.alias("country"), "negativereason").where(
        F.col("country").isNotNull() & (F.col("country") != "") & ~F.col("country").isin("UNKNOWN", "COUNTRY"))
    counts = count_by(neg, ["country", "negativereason"])
    per_country = counts.groupBy("country").agg(F.sum("count").cast("long").alias("complaint_count"))
    total = per_country.agg(F.sum("complaint_count")).scalar()
    top = mode_per_group(counts, "country", "negativereason", name="top_reason")
    return (per_country.join(top.select("country", "top_reason"), "country", "left")
            .select("country", "complaint_count",
                    percent_half_up(F.col("complaint_count"), total).alias("percentage_of_total"),
                    F.coalesce(F.col("top_reason"), F.lit("N/A")).alias("top_complaint_reason"))
            .orderBy(F.col("complaint_count").desc(), F.col("country").asc_nulls_last()))


def top_complaint_countries(j: DataFrame, n: int = 10) -> DataFrame:
    """The n raw country values with most negative judgments; the sort decides ties at the cut."""
    counts = count_by(_negative(j).select(F.col("_country").alias("country")), "country", "complaints_count")
    return sort_by_measure(counts, "complaints_count", "country").limit(n)


# --- trust -----------------------------------------------------------------------------

def trust_counts(j: DataFrame) -> DataFrame:
    """Judgments per (channel, trust), where both are known."""
    return count_by(j.where(F.col("_channel").isNotNull() & F.col("_trust").isNotNull()).select(
        F.col("_channel").alias("channel"), F.col("_trust").cast(TRUST_TYPE).alias("trust")), ["channel", "trust"])


def trust_by_channel_from_counts(counts: DataFrame) -> DataFrame:
    """Exact mean and median trust per channel from judgments per (channel, trust)."""
    # types that keep all digits of the product; trust scores are below 1000
    weighed = F.col("trust").cast("decimal(18,15)") * F.col("count").cast("decimal(19,0)")
    means = counts.groupBy("channel").agg(F.sum(weighed).alias("_sum"), F.sum("count").alias("_n"))
    medians = median_of_counts(counts, "channel", "trust")
    return (means.join(medians.select("channel", "median"), "channel", "inner")
            .select("channel",
                    decimal_mean_half_up(F.col("_sum"), F.col("_n"), TRUST_TYPE.scale).alias("mean_trust_score"),
                    round_half_up(F.col("median")).alias("median_trust_score"))
            .orderBy(F.col("channel").asc()))


def trust_by_channel(j: DataFrame) -> DataFrame:
    """Exact mean and median trust per channel, rounded half away from zero to 2 places.

    Both come from one count per (channel, trust), so the judgments are read once.
    """
    return trust_by_channel_from_counts(cut(trust_counts(j)))


def approx_median_trust_by_channel(j: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median trust per channel with rank error at most n / accuracy, and exact n."""
    rows = j.where(F.col("_channel").isNotNull() & F.col("_trust").isNotNull()).select(
        F.col("_channel").alias("channel"), F.col("_trust").alias("trust"))
    return approx_median_by(rows, "channel", "trust", accuracy).select(
        "channel", "n_rows", F.col("approx_median").cast(TRUST_TYPE).alias("approx_median")).orderBy("channel")


def avg_trust_by_airline(j: DataFrame) -> DataFrame:
    """Unrounded mean trust per airline over all judgments; highest first, missing means first."""
    means = j.groupBy("airline").agg(F.avg("_trust").cast("double").alias("avg_trust"))
    return means.orderBy(F.col("avg_trust").desc_nulls_first(), F.col("airline").asc_nulls_last())


# --- sentiment counts ------------------------------------------------------------------

def negative_by_airline(j: DataFrame) -> DataFrame:
    """Negative judgments per airline, largest first."""
    counts = count_by(_negative(j), "airline")
    return sort_by_measure(counts, "count", "airline").select(
        "airline", F.lit(NEGATIVE).alias("airline_sentiment"), "count")


def negative_share_by_airline(j: DataFrame) -> DataFrame:
    """Per airline, all judgments, the negative ones, and their share; highest share first."""
    counts = j.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        F.count(F.when(F.col("airline_sentiment") == NEGATIVE, F.lit(1))).alias("n_negative"))
    return counts.select("airline", "n_judgments", "n_negative",
                         (F.col("n_negative") / F.col("n_judgments")).cast("double").alias("negative_share")
                         ).orderBy(F.col("negative_share").desc(), F.col("airline").asc_nulls_last())


def sentiment_matrix(counts: DataFrame) -> DataFrame:
    """Wide (airline, negative, neutral) form of a long (airline, airline_sentiment, count) table.

    Fed with :func:`negative_by_airline`, the neutral column is all zero, as the stacked chart
    of the dashboard shows it. The order is that of the input: most negative rows first.
    """
    wide = pivot_counts(counts, "airline", "airline_sentiment", ["negative", "neutral"])
    return wide.orderBy(F.col("negative").desc(), F.col("airline").asc_nulls_last())


def sentiment_matrix_all_labels(j: DataFrame) -> DataFrame:
    """Judgments per airline for each of the three labels in wide form, most negative first."""
    counts = count_by(j.where(F.col("airline_sentiment").isin(*SENTIMENT_LABELS)), ["airline", "airline_sentiment"])
    wide = pivot_counts(counts, "airline", "airline_sentiment", list(SENTIMENT_LABELS))
    return wide.orderBy(F.col("negative").desc(), F.col("airline").asc_nulls_last())


def utc_day(at: Column) -> Column:
    """The UTC day of a time, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def daily_label_counts(j: DataFrame) -> DataFrame:
    """Per (airline, UTC day of ``created_at``): judgments of each exact label and all judgments.

    One aggregate with conditional counts, combined map-side, so a hot airline or a busy day
    costs one partial row per task before the shuffle. A judgment without ``created_at`` falls
    on a missing day, which is a group of its own.
    """
    label_counts = [F.count(F.when(F.col("airline_sentiment") == lab, F.lit(1))).alias(lab)
                    for lab in SENTIMENT_LABELS]
    return (j.groupBy("airline", utc_day(F.col("created_at")).alias("day"))
            .agg(*label_counts, F.count(F.lit(1)).alias("n_judgments")))


def daily_sentiment_trend(j: DataFrame) -> DataFrame:
    """Negative, neutral and positive judgments per airline per day, oldest day first.

    ``n_judgments`` counts every judgment of the day, including other or missing labels, so
    the three label columns need not add up to it.
    """
    return daily_label_counts(j).orderBy(F.col("day").asc_nulls_last(), F.col("airline").asc_nulls_last())


def distinct_airlines(j: DataFrame) -> DataFrame:
    """The airline values among negative judgments, ascending with a missing airline last."""
    return distinct_values(_negative(j), "airline")


def judgments_shape(j: DataFrame) -> DataFrame:
    """Row and column count of the judgments table."""
    return table_shape(j)


def detail_charts_page(j: DataFrame, top_n: int = 10) -> DataFrame:
    """The detailed analysis page in long form (chart, label, series, value), from one scan.

    One grouping-sets aggregate gives negative counts and mean trust per airline, negative
    counts per raw country and counts per reason. Each aggregated row is turned into its chart
    cells in one projection; only the country chart needs a rank, taken over aggregated rows.
    """
    neg = (F.col("airline_sentiment") == NEGATIVE)
    sets = (j.select("airline", "_country", "negativereason", "_trust", "airline_sentiment")
            .groupingSets([["airline"], ["_country"], ["negativereason"]], "airline", "_country", "negativereason")
            .agg(F.count(F.when(neg, F.lit(1))).alias("n_negative"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.avg("_trust").cast("double").alias("avg_trust"),
                 F.grouping_id().alias("_gid")))
    # grouping_id bits (1 = not grouped): airline 4, _country 2, negativereason 1.
    by_airline, by_country, by_reason = F.col("_gid") == 3, F.col("_gid") == 5, F.col("_gid") == 6
    has_negative = F.col("n_negative") > 0
    n_negative = F.col("n_negative").cast("double")

    def cell(chart: str, order: int, keep, label, series: str, value, sort_key):
        return F.struct(F.lit(chart).alias("chart"), F.lit(order).alias("_s"), keep.alias("_keep"),
                        label.alias("label"), F.lit(series).alias("series"), value.cast("double").alias("value"),
                        sort_key.cast("double").alias("_k"))

    cells = sets.select(F.explode(F.array(
        cell("negative_by_airline", 0, by_airline & has_negative, F.col("airline"), "negative", n_negative, n_negative),
        cell("sentiment_matrix", 1, by_airline & has_negative, F.col("airline"), "negative", n_negative, n_negative),
        cell("sentiment_matrix", 1, by_airline & has_negative, F.col("airline"), "neutral", F.lit(0.0), n_negative),
        cell("avg_trust_by_airline", 2, by_airline, F.col("airline"), "avg_trust", F.col("avg_trust"), F.lit(0.0)),
        cell("top_complaint_countries", 3, by_country & has_negative, F.col("_country"), "complaints", n_negative,
             n_negative),
        cell("negative_reasons", 4, by_reason & F.col("negativereason").isNotNull(), F.col("negativereason"),
             "count", F.col("n_rows"), F.col("n_rows")),
    )).alias("c")).select("c.*").where(F.col("_keep"))
    ranked = cells.withColumn("_rank", F.row_number().over(
        Window.partitionBy("chart", "series").orderBy(F.col("_k").desc(), F.col("label").asc_nulls_last())))
    kept = ranked.where((F.col("chart") != "top_complaint_countries") | (F.col("_rank") <= top_n))
    return kept.orderBy("_s", F.col("_k").desc(), F.col("label").asc_nulls_last(), "series").select(
        "chart", "label", "series", "value")
