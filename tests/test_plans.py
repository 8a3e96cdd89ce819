"""Physical plans: no Python in the classifier, a broadcast lexicon, pruned and filtered scans."""

import io
import re
from contextlib import redirect_stdout

import pytest

from contrail import jobs
from contrail.plans import crowd, learned_sentiment, vocabulary
from contrail.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["classify_sentiment", "lexicon_votes", "token_scores", "clean_texts",
                                  "classifier_crowd_agreement_by_airline", "lexicon_coverage"])
def test_text_jobs_run_without_python(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("name", ["classify_sentiment", "token_scores", "lexicon_coverage"])
def test_lexicon_is_broadcast(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_negative_reports_push_the_filter_and_prune_columns(spark, tables):
    plan = plan_of(jobs.negative_by_airline(spark, tables))
    assert "PushedFilters: [IsNotNull(airline_sentiment), EqualTo(airline_sentiment,negative)]" in plan
    assert "ReadSchema: struct<airline_sentiment:string,airline:string>" in plan


def test_trust_report_reads_three_columns(spark, tables):
    plan = plan_of(jobs.avg_trust_by_airline(spark, tables))
    assert "ReadSchema: struct<_trust:decimal(27,15),airline:string>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, tables):
    plan = plan_of(jobs.country_complaints(spark, tables))
    assert "partial_count" in plan


def test_pages_scan_once(spark, tables):
    for name in ("delay_page", "detail_charts_page"):
        scans = re.findall(r"^\(\d+\) Scan parquet", plan_of(getattr(jobs, name)(spark, tables)), re.M)
        assert len(scans) == 1, name


def test_country_complaints_aggregate_one_scan_for_both_uses(spark, tables):
    df = jobs.country_complaints(spark, tables)
    filters = set(re.findall(r"PushedFilters: (\[.*_country.*\])", plan_of(df)))
    assert len(filters) == 1


@pytest.mark.parametrize("name", ["classify_judgments", "classifier_crowd_agreement_by_airline",
                                  "classifier_confusion", "gold_post_accuracy"])
def test_classifier_aggregates_tokens_without_sorting(spark, tables, name):
    assert "SortAggregate" not in plan_of(getattr(jobs, name)(spark, tables))


def test_copies_of_judgments_are_removed_after_the_shuffle(spark, tables):
    judgments, gold = Tables(spark, tables).judgments(), Tables(spark, tables).gold_tweets()
    for df in (crowd.one_row_per_judgment(judgments), learned_sentiment.labelled_texts(judgments, gold)):
        first_branch = plan_of(df).split("Scan parquet", 1)[0]
        assert "Aggregate" not in first_branch.rsplit("Exchange", 1)[1]


def test_each_text_is_cut_into_words_once(spark, tables):
    first_branch = plan_of(jobs.token_frequencies(spark, tables)).split("Scan parquet", 1)[0]
    assert "Aggregate" in first_branch.rsplit("Generate", 1)[1]


def test_words_count_once_for_a_judgment_with_several_texts(spark):
    rows = [(1, "late late bag"), (1, "late crew"), (2, "late late bag"), (2, "late late bag"), (None, "bag"), (3, None)]
    senses = spark.createDataFrame([("bag", 1, 0.5, 0.0)], "word string, sense_order int, pos_score double, neg_score double")
    found = vocabulary.token_frequencies(spark.createDataFrame(rows, "judgment_id long, text string"), senses)
    assert sorted(map(tuple, found.collect())) == [("bag", 4, 2, True), ("crew", 1, 1, False), ("late", 7, 2, False)]
