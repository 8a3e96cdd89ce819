"""Runnable jobs: each reads a folder of tables and returns the result of one report or pipeline.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``judgments.parquet``,
``csv_uploads.parquet``, ``gold_tweets.parquet`` and ``senses.parquet``. Jobs that store a
table write it to ``store_dir`` when given, else to a new folder below the session's shared
checkpoint folder, and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.relational import page_by_key
from contrail.operators.stored import cut, discard
from contrail.plans import complaints, crowd, dashboard, ingest, label_inference, learned_sentiment, phrase_tuning, posts, reports, scoring, vocabulary
from contrail.schema import JUDGMENTS
from contrail.session import shared_dir
from contrail.sources import tables, uploads
from contrail.sources.tables import Tables
from contrail.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- scans and sinks -------------------------------------------------------------------------

def read_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).judgments()


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.judgments_shape(_t(spark, tables_dir).judgments())


def append_judgments(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create an empty target with the judgments schema, append every row, return the target."""
    target = store_dir or shared_dir(spark, "judgments_copy")
    tables.create_table(spark, target, JUDGMENTS)
    tables.append_table(_t(spark, tables_dir).judgments(), target)
    return tables.read_table(spark, target, JUDGMENTS)


# --- raw exports -----------------------------------------------------------------------------

def detect_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.detect_encodings(_t(spark, tables_dir).csv_uploads())


def read_upload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_upload_records(_t(spark, tables_dir).csv_uploads())


def normalize_upload_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.normalize_upload_headers(_t(spark, tables_dir).csv_uploads())


def detect_missing_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.detect_missing_tokens(_t(spark, tables_dir).csv_uploads())


def validate_upload_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The quarantine of refused files and records, written with raw fields, then returned."""
    target = store_dir or shared_dir(spark, "upload_quarantine")
    refused = uploads.validate_upload_records(_t(spark, tables_dir).csv_uploads())
    tables.append_table(refused, target)
    return spark.read.parquet(target).select("source_path", "record_no", "problem")


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.ingest_file_report(_t(spark, tables_dir).csv_uploads())


def ingest_judgment_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every export into a judgments table (and quarantine), returning the loaded rows."""
    root = store_dir or shared_dir(spark, "ingest")
    result = ingest.ingest_judgment_files(_t(spark, tables_dir).csv_uploads(), f"{root}/judgments",
                                          f"{root}/quarantine")
    log.info("ingested %s", result)
    return result.read_target(spark)


# --- delay page ------------------------------------------------------------------------------

def delay_mentions_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_mentions_by_airline(_t(spark, tables_dir).judgments())


def delay_mentions_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_mentions_by_location(_t(spark, tables_dir).judgments())


def delay_mentions_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_mentions_total(_t(spark, tables_dir).judgments())


def delay_mentions_whole_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_mentions_whole_words(_t(spark, tables_dir).judgments())


def delay_mention_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_mention_rows(_t(spark, tables_dir).judgments())


def delay_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_page(_t(spark, tables_dir).judgments())


# --- complaints and trust --------------------------------------------------------------------

def top_negative_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_negative_reasons(_t(spark, tables_dir).judgments())


def country_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_complaints(_t(spark, tables_dir).judgments())


def country_complaints_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_complaints_normalized(_t(spark, tables_dir).judgments())


def top_reason_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_reason_per_country(_t(spark, tables_dir).judgments())


def trust_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trust_by_channel(_t(spark, tables_dir).judgments())


def approx_median_trust_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_median_trust_by_channel(_t(spark, tables_dir).judgments())


def negative_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_by_airline(_t(spark, tables_dir).judgments())


def negative_share_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_share_by_airline(_t(spark, tables_dir).judgments())


def sentiment_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_matrix(reports.negative_by_airline(_t(spark, tables_dir).judgments()))


def sentiment_matrix_all_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_matrix_all_labels(_t(spark, tables_dir).judgments())


def avg_trust_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_trust_by_airline(_t(spark, tables_dir).judgments())


def top_complaint_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_complaint_countries(_t(spark, tables_dir).judgments())


def negative_reason_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_reason_distribution(_t(spark, tables_dir).judgments())


def daily_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sentiment_trend(_t(spark, tables_dir).judgments())


def distinct_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_airlines(_t(spark, tables_dir).judgments())


def detail_charts_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detail_charts_page(_t(spark, tables_dir).judgments())


# --- crowd -----------------------------------------------------------------------------------

def worker_gold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.worker_gold_accuracy(_t(spark, tables_dir).judgments())


def post_majority_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.post_majority_sentiment(_t(spark, tables_dir).judgments())


def worker_majority_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.worker_majority_agreement(_t(spark, tables_dir).judgments())


def trust_weighted_post_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.trust_weighted_post_label(_t(spark, tables_dir).judgments())


def extract_gold_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.extract_gold_posts(_t(spark, tables_dir).judgments())


# --- text and lexicon ------------------------------------------------------------------------

def clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary.clean_texts(_t(spark, tables_dir).judgments())


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary.tokenize_texts(_t(spark, tables_dir).judgments())


def first_sense_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary.lexicon_of(_t(spark, tables_dir).senses())


def token_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return vocabulary.token_scores(t.judgments(), t.senses())


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return vocabulary.token_frequencies(t.judgments(), t.senses())


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return vocabulary.lexicon_coverage(t.judgments(), t.senses())


# --- scoring of gold posts -------------------------------------------------------------------

def emoji_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.gold_emoji_votes(_t(spark, tables_dir).gold_tweets())


def lexicon_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.gold_lexicon_votes(t.gold_tweets(), t.senses())


def phrase_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.gold_phrase_votes(_t(spark, tables_dir).gold_tweets())


def phrase_votes_whole_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.gold_phrase_votes(_t(spark, tables_dir).gold_tweets(), whole_words=True)


def classify_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.classify_sentiment(t.gold_tweets(), t.senses())


def classify_with_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.classify_with_emoji(t.gold_tweets(), t.senses())


def score_and_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the results table with the scored gold posts and return the stored rows."""
    t = _t(spark, tables_dir)
    target = store_dir or shared_dir(spark, "sentiment_results")
    report = scoring.score_and_store(t.gold_tweets(), t.senses(), target)
    log.info("scored %d gold posts, fraction correct %s", report.n_rows, report.fraction_correct)
    return scoring.read_stored_results(spark, target)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.score_results(t.gold_tweets(), t.senses())


def overall_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.overall_accuracy(_scored(spark, tables_dir))


def result_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The results table has one row per gold post, so the gold table gives the same count.
    return scoring.result_page_count(_t(spark, tables_dir).gold_tweets())


def result_page(spark: SparkSession, tables_dir: str, page: int = 1, per_page: int = 20) -> DataFrame:
    # only the posts of the page are scored
    t = _t(spark, tables_dir)
    shown = page_by_key(t.gold_tweets(), "row_id", page, per_page)
    return scoring.result_page(scoring.score_results(shown, t.senses()), 1, per_page)


def results_page_view(spark: SparkSession, tables_dir: str, page: int = 1, per_page: int = 20,
                      store_dir: str | None = None) -> DataFrame:
    """Score and store once, then build the page and its totals from the stored results."""
    stored = score_and_store(spark, tables_dir, store_dir)
    return scoring.results_page_view(stored, page, per_page)


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.annotator_agreement(_t(spark, tables_dir).judgments())


def classifier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.classifier_confusion(_scored(spark, tables_dir))


def accuracy_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.accuracy_by_airline(scoring.score_results(t.gold_tweets(), t.senses()), t.gold_tweets())


# --- classification of stored judgments ------------------------------------------------------

def classify_judgments(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Label every stored judgment, write the labelled rows to a results table, return them."""
    t = _t(spark, tables_dir)
    target = store_dir or shared_dir(spark, "judgment_labels")
    tables.append_table(scoring.classify_judgments(t.judgments(), t.senses()), target)
    return spark.read.parquet(target)


def classifier_crowd_agreement_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.classifier_crowd_agreement_by_airline(t.judgments(), t.senses())


def gold_post_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.gold_post_accuracy(t.judgments(), t.senses())


# --- estimates from the crowd ----------------------------------------------------------------

def infer_post_labels(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimate every post's true label; stores the posts and each worker's error rates."""
    root = store_dir or shared_dir(spark, "post_labels")
    labelled, rates = label_inference.infer_post_labels(_t(spark, tables_dir).judgments())
    tables.replace_table(rates, f"{root}/worker_error_rates")
    tables.replace_table(labelled, f"{root}/posts")
    return spark.read.parquet(f"{root}/posts")


def train_sentiment_classifier(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Learn a classifier from the crowd, store it, and set its labels of the gold posts beside the lexicon's.

    Judgments of texts that are gold posts are left out, so neither classifier has seen them.
    """
    t, target = _t(spark, tables_dir), store_dir or shared_dir(spark, "sentiment_model")
    texts = cut(learned_sentiment.labelled_texts(t.judgments(), t.gold_tweets()))
    tables.replace_table(learned_sentiment.train(texts), target)
    discard(texts)
    compared = cut(learned_sentiment.compare_with_lexicon(t.gold_tweets(), t.senses(), spark.read.parquet(target)))
    gold = F.col("airline_sentiment_gold")
    right = compared.agg(F.count(F.lit(1)), *[F.count(F.when(F.col(name) == gold, 1)) for name in ("lexicon_label", "learned_label")]).first()
    log.info("of %d gold posts the lexicon labels %d right and the learned classifier %d", *right)
    return compared


def tune_phrase_lists(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Shorten the classifier's phrase lists by the gold posts; stores the phrases that remain, returns the steps."""
    t, root = _t(spark, tables_dir), store_dir or shared_dir(spark, "phrase_lists")
    steps = phrase_tuning.tune_phrase_lists(t.gold_tweets(), t.senses(), t.judgments())
    tables.replace_table(spark.createDataFrame(phrase_tuning.remaining_phrases(steps), "list string, phrase string"), root)
    return spark.createDataFrame([tuple(vars(step).values()) for step in steps], "step int, phrase string, list string, n_correct long, n_correct_stored long")


def distinctive_reason_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaints.distinctive_reason_words(_t(spark, tables_dir).judgments())


def complaint_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaints.complaint_themes(_t(spark, tables_dir).judgments())


def worker_trust_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.worker_trust_drift(_t(spark, tables_dir).judgments())


def worker_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.worker_sessions(_t(spark, tables_dir).judgments())


def audit_gold_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd.audit_gold_posts(_t(spark, tables_dir).judgments())


# --- stored tables that are kept up to date ---------------------------------------------------

def publish_dashboard_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the nine report tables of the dashboard pages; returns all their rows in one table."""
    return dashboard.publish_dashboard_tables(_t(spark, tables_dir).judgments(), store_dir or shared_dir(spark, "dashboard"))


def build_post_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the table with one record per post, which readers see whole at any time."""
    stored = VersionedTable(spark, store_dir or shared_dir(spark, "posts"))
    stored.publish(posts.build_post_table(_t(spark, tables_dir).judgments()))
    return stored.read()


def remove_repeated_judgments(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored judgments by one row for each, after loads that ran more than once.

    The stored table is the current version at ``store_dir``; before the first run that is the one in
    ``tables_dir``, which itself is never changed. Without repeated rows nothing is written again.
    """
    stored = VersionedTable(spark, store_dir or shared_dir(spark, "judgments"))
    first = stored.current() is None
    judgments = _t(spark, tables_dir).judgments() if first else stored.read(JUDGMENTS)
    sizes = judgments.select("judgment_id").repartition("judgment_id").groupBy("judgment_id").agg(F.count(F.lit(1)).alias("n"))
    removed = sizes.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    log.info("%d repeated rows of judgments removed", removed)
    if first or removed:
        stored.publish(crowd.one_row_per_judgment(judgments))
    return stored.read(JUDGMENTS)
