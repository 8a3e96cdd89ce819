"""All report tables of the dashboard pages from one pass over the judgments.

Judgments are counted once per combination of the columns that the reports group by. Nine reports
are then sums over these counts, which are far fewer than the judgments, and each is published as a
new version of its own table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import mentions_any
from contrail.operators.relational import sort_by_measure
from contrail.operators.stored import cut
from contrail.plans import reports
from contrail.sources.versions import VersionedTable

#: The columns of each report that the overview shows as label, detail and value.
SHOWN = {
    "delay_mentions_by_airline": ("airline", None, "count"),
    "delay_mentions_by_location": ("location", None, "count"),
    "top_negative_reasons": ("airline", "negativereason", "reason_count"),
    "country_complaints": ("country", "top_complaint_reason", "complaint_count"),
    "trust_by_channel": ("channel", None, "mean_trust_score"),
    "negative_by_airline": ("airline", "airline_sentiment", "count"),
    "avg_trust_by_airline": ("airline", None, "avg_trust"),
    "top_complaint_countries": ("country", None, "complaints_count"),
    "negative_reason_distribution": ("reason", None, "count"),
}


def dashboard_reports(j: DataFrame, top_countries: int = 10) -> dict[str, DataFrame]:
    """The nine reports by name, each with the rows and columns of the report of that name."""
    groups = ["airline", "_country", "negativereason", "airline_sentiment"]
    cells = j.groupBy(*groups, mentions_any(F.col("text")).alias("delayed")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_trust").alias("trust"), F.count("_trust").alias("trusted"))
    cells = cut(cells)
    negative, delayed = cells.where(F.col("airline_sentiment") == reports.NEGATIVE), cells.where("delayed")

    def sums(rows: DataFrame, keys: dict[str, str], name: str = "count") -> DataFrame:
        return rows.groupBy(*[F.col(column).alias(key) for key, column in keys.items()]).agg(F.sum("n").alias(name))

    known = negative.where(F.col("_country").isNotNull() & (F.col("_country") != "unknown"))
    by_airline = sort_by_measure(sums(negative, {"airline": "airline"}), "count", "airline")
    trust = cells.groupBy("airline").agg((F.sum("trust") / F.sum("trusted")).cast("double").alias("avg_trust"))
    return {
        "delay_mentions_by_airline": sort_by_measure(sums(delayed, {"airline": "airline"}), "count", "airline"),
        "delay_mentions_by_location": sort_by_measure(sums(delayed, {"location": "_country"}), "count", "location"),
        "top_negative_reasons": reports.top_reasons_from_counts(
            sums(negative.where("negativereason is not null"), {"airline": "airline", "negativereason": "negativereason"})),
        "country_complaints": reports.country_complaints_from_counts(sums(known, {"_country": "_country", "negativereason": "negativereason"})),
        "trust_by_channel": reports.trust_by_channel(j),
        "negative_by_airline": by_airline.select("airline", F.lit(reports.NEGATIVE).alias("airline_sentiment"), "count"),
        "avg_trust_by_airline": trust.orderBy(F.col("avg_trust").desc_nulls_first(), F.col("airline").asc_nulls_last()),
        "top_complaint_countries": sort_by_measure(
            sums(negative, {"country": "_country"}, "complaints_count"), "complaints_count", "country").limit(top_countries),
        "negative_reason_distribution": sort_by_measure(
            sums(cells.where("negativereason is not null"), {"reason": "negativereason"}), "count", "reason"),
    }


def publish_dashboard_tables(j: DataFrame, folder: str) -> DataFrame:
    """Store each report as a table of its own below ``folder`` and return all their rows in one.

    The overview has ``report``, ``label``, ``detail`` and ``value``.
    """
    shown = []
    for name, report in dashboard_reports(j).items():
        table = VersionedTable(j.sparkSession, f"{folder}/{name}")
        table.publish(report)
        label, detail, value = SHOWN[name]
        shown.append(table.read().select(
            F.lit(name).alias("report"), F.col(label).alias("label"),
            (F.col(detail) if detail else F.lit(None).cast("string")).alias("detail"), F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.union, shown)
