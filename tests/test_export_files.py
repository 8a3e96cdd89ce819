"""Exports in folders, CSV files written and read back, and one file parsed by several tasks. All contents are made up."""

import random

import pytest

from contrail.plans import scoring
from contrail.schema import GOLD_TWEETS, SENSES
from contrail.sources.tables import write_csv

ODD_TEXTS = ["a, b", 'say "hi"', '"', " outer ", "two\nlines", "cr\r\nlf", "lone\rcr", "\\", "❤️ thank you", "x" * 50_000, "\n\n", '""\n"']


@pytest.fixture()
def folder(tmp_path):
    header = "_id,_unit_id,_worker_id,airline_sentiment,airline,text"
    files = {"a.csv": f"{header}\n1,10,20,negative,A,late\nx,1,1,neutral,A,bad id\n", "deep/er/b c.csv": f"{header}\n2,10,20,neutral,B,{'long ' * 50_000}\n",
             "deep/clash.csv": "_id,text, Text,country,_country\n1,a,b,c,d\n", "empty.csv": ""}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    return str(tmp_path)


def test_gold_posts_are_scored_from_csv(spark, scratch):
    texts = [*ODD_TEXTS, "", "NA", None, "delayed"]
    gold = spark.createDataFrame([(i, None, text, "negative" if i % 2 else " Neutral") for i, text in enumerate(texts)], GOLD_TWEETS)
    write_csv(gold.drop("airline").repartition(3), f"{scratch}/csv")
    senses = spark.createDataFrame([], SENSES)
    for _ in range(2):  # a second run replaces the results
        report = scoring.score_gold_csv(spark, f"{scratch}/csv", senses, f"{scratch}/results")
    stored = {r.row_id: r for r in scoring.read_stored_results(spark, f"{scratch}/results").collect()}
    assert report.n_rows == len(stored) == len(texts)
    assert [stored[i].text for i in range(len(texts))] == [*ODD_TEXTS, None, None, None, "delayed"]
    assert stored[len(texts) - 1].accuracy_score == report.n_correct == 1 and stored[0].airline_sentiment_gold == " Neutral"


@pytest.fixture()
def small_splits(spark):
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "3000")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)
