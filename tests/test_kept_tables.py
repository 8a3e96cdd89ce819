"""Tables that are replaced while in use, the dashboard's report tables, worker drift and pages by key."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.relational import page_by_key, paginate
from contrail.plans import crowd
from contrail.plans.dashboard import SHOWN
from contrail.sources.versions import VersionedTable
from helpers import as_multiset, judgments_df, rows_of


def test_readers_see_the_last_complete_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read("id long").count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    before = table.read()
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        table.publish(failing)
    assert table.read().count() == 3
    table.publish(table.read().where("id > 0"))  # a table may be replaced by what is read from it
    assert table.read().count() == 2 and before.count() == 3


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dashboard_tables_equal_their_reports(spark, data_dir, scratch, tables):
    shown = jobs.publish_dashboard_tables(spark, f"{data_dir}/{tables}", scratch)
    for name, (label, detail, value) in SHOWN.items():
        wanted = getattr(jobs, name)(spark, f"{data_dir}/{tables}")
        stored = VersionedTable(spark, f"{scratch}/{name}").read()
        assert stored.columns == wanted.columns and as_multiset(stored.collect()) == as_multiset(wanted.collect()), name
        rows = wanted.select(F.col(label), F.col(detail) if detail else F.lit(None), F.col(value).cast("double"))
        assert as_multiset(shown.where(F.col("report") == name).drop("report").collect()) == as_multiset(rows.collect()), name


def test_repeated_judgments_are_removed_once(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    once = jobs.remove_repeated_judgments(spark, tables, scratch)
    version = VersionedTable(spark, scratch).current()
    everything = jobs.read_judgments(spark, tables)
    assert once.columns == everything.columns and as_multiset(once.collect()) == as_multiset(everything.distinct().collect())
    assert once.count() < everything.count()
    jobs.remove_repeated_judgments(spark, tables, scratch)
    assert VersionedTable(spark, scratch).current() == version


def test_worker_drift_by_hand(spark):
    # Made-up judgments of one worker: two days with trust, one between them without, and a late row of the first day.
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    rows = [
        {"created_at": at(1, 23), "_trust": "0.6", "airline_sentiment": "negative", "airline_sentiment_gold": "neutral\nnegative"},
        {"created_at": at(1, 1), "_trust": "0.7", "airline_sentiment": None, "airline_sentiment_gold": "neutral", "loaded_at": at(9, 0)},
        {"created_at": at(1, 2), "_trust": "0.7", "airline_sentiment": "neutral", "airline_sentiment_gold": "neutral"},
        {"created_at": at(3, 0), "airline_sentiment": "neutral"},
        {"created_at": at(4, 0), "_trust": "0.9", "airline_sentiment": "positive", "airline_sentiment_gold": "positive"},
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = sorted(rows_of(crowd.worker_trust_drift(judgments_df(spark, [*rows, dict(rows[0], judgment_id=1)]))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    d, day = Decimal, lambda n: dt.date(2026, 3, n)
    assert found == [
        (1, day(1), 3, d("0.6667"), None, 3, 2, d("0.6667"), None),
        (1, day(3), 1, None, None, 0, 0, None, None),
        (1, day(4), 1, d("0.9000"), d("0.2333"), 1, 1, d("1.0000"), d("0.3333")),
    ]


def test_drift_adds_up_to_the_gold_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    days = jobs.worker_trust_drift(spark, tables).groupBy("worker_id").agg(F.sum("n_gold"), F.sum("n_correct")).where("`sum(n_gold)` > 0")
    assert as_multiset(days.collect()) == as_multiset(jobs.worker_gold_accuracy(spark, tables).drop("accuracy").collect())


def test_pages_by_key_are_those_of_the_sorted_table(spark):
    rows = spark.range(0, 300, 7).union(spark.range(2000, 2020)).union(spark.createDataFrame([(-5,)], "id long")).repartition(4)
    for page in (1, 2, 5, 9, 10, 99):
        assert page_by_key(rows, "id", page, 7, width=50).collect() == paginate(rows, ["id"], page, 7).collect()
    with pytest.raises(ValueError):
        page_by_key(rows, "id", 0)
