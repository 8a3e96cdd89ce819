"""Hand-worked report cases over a dozen invented judgments, row order asserted."""

from decimal import Decimal

import pytest

from contrail.plans import reports
from helpers import judgments_df, rows_of

# Invented judgments: (id, airline, sentiment, reason, country, channel, trust, text).
ROWS = [
    (1, "A", "negative", "Late", "USA", "web", "0.8049", "Flight DELAYED again"),
    (2, "A", "negative", "Late", "USA", "web", "0.8051", "free chocolate"),
    (3, "A", "negative", "Bags", "USA", "app", "1.0000", "cancelled"),
    (4, "A", "negative", "Seat", " USA", "app", "0.5000", "on hold"),
    (5, "B", "negative", None, "CAN", "app", "0.6000", "held at gate"),
    (6, "B", "negative", None, "CAN", None, "0.9000", None),
    (7, "B", "negative", "Bags", "CAN", "web", None, "still waiting"),
    (8, "B", "negative", "Late", "unknown", None, "0.7000", "late"),
    (9, "B", "negative", "Late", "country", None, "0.8000", "ok"),
    (10, "B", "negative", "Late", None, None, "0.6000", "postponed"),
    (11, "C", "positive", None, "USA", "web", None, "thank you"),
    (12, "C", "neutral", "Bags", "GBR", None, None, "fine"),
]


@pytest.fixture(scope="module")
def j(spark):
    return judgments_df(spark, [
        {"judgment_id": i, "airline": a, "airline_sentiment": s, "negativereason": r, "_country": c,
         "_channel": ch, "_trust": Decimal(t) if t else None, "text": x}
        for i, a, s, r, c, ch, t, x in ROWS])


def test_delay_by_airline_counts_substrings(j):
    assert rows_of(reports.delay_mentions_by_airline(j)) == [("B", 4), ("A", 2)]


def test_delay_by_location_keeps_placeholders_and_null(j):
    assert rows_of(reports.delay_mentions_by_location(j)) == [("CAN", 2), ("USA", 2), ("unknown", 1), (None, 1)]


def test_delay_total(j):
    assert rows_of(reports.delay_mentions_total(j)) == [(6,)]


def test_delay_whole_words_drops_inner_matches(j):
    # 'chocolate' no longer matches 'late'.
    assert rows_of(reports.delay_mentions_whole_words(j)) == [("B", 4), ("A", 1)]


def test_delay_page_sections_agree(j):
    rows = rows_of(reports.delay_page(j))
    assert [r for r in rows if r[0] == "airline"] == [("airline", "B", 4), ("airline", "A", 2)]
    assert [r for r in rows if r[0] == "total"] == [("total", None, 6)]
    assert sum(r[2] for r in rows if r[0] == "location") == 6


@pytest.mark.parametrize("k", [2, 5])
def test_top_reasons_keep_ties(j, k):
    assert rows_of(reports.top_negative_reasons(j, k)) == [
        ("A", "Late", 2), ("A", "Bags", 1), ("A", "Seat", 1), ("B", "Late", 3), ("B", "Bags", 1)]


def test_country_complaints_raw_groups_trimmed_labels(j):
    assert rows_of(reports.country_complaints(j)) == [
        ("CAN", 3, Decimal("42.86"), "N/A"), ("USA", 3, Decimal("42.86"), "Late"), ("USA", 1, Decimal("14.29"), "Late")]


def test_country_complaints_normalized_merges_spellings(j):
    assert rows_of(reports.country_complaints_normalized(j)) == [
        ("USA", 4, Decimal("57.14"), "Late"), ("CAN", 3, Decimal("42.86"), "N/A")]


def test_top_reason_per_country_null_can_win(j):
    got = {r[0]: r[1:] for r in rows_of(reports.top_reason_per_country(j))}
    assert got["CAN"] == (None, 2)
    assert got["USA"] == ("Late", 2)
    assert got["country"] == ("Late", 1)
    assert "unknown" not in got


def test_trust_by_channel_rounds_exact_halves_up(j):
    assert rows_of(reports.trust_by_channel(j)) == [
        ("app", Decimal("0.70"), Decimal("0.60")), ("web", Decimal("0.81"), Decimal("0.81"))]


def test_negative_by_airline(j):
    assert rows_of(reports.negative_by_airline(j)) == [("B", "negative", 6), ("A", "negative", 4)]


def test_sentiment_matrix_neutral_is_zero(j):
    assert rows_of(reports.sentiment_matrix(reports.negative_by_airline(j))) == [("B", 6, 0), ("A", 4, 0)]


def test_sentiment_matrix_all_labels(j):
    assert rows_of(reports.sentiment_matrix_all_labels(j)) == [("B", 6, 0, 0), ("A", 4, 0, 0), ("C", 0, 1, 1)]


def test_avg_trust_null_first(j):
    rows = rows_of(reports.avg_trust_by_airline(j))
    assert [r[0] for r in rows] == ["C", "A", "B"]
    assert rows[0][1] is None
    assert rows[1][1] == pytest.approx(0.7775)
    assert rows[2][1] == pytest.approx(0.72)


def test_top_complaint_countries_raw_keys(j):
    assert rows_of(reports.top_complaint_countries(j)) == [
        ("CAN", 3), ("USA", 3), (" USA", 1), ("country", 1), ("unknown", 1), (None, 1)]


def test_top_complaint_countries_cut_uses_sort_order(j):
    assert rows_of(reports.top_complaint_countries(j, 3)) == [("CAN", 3), ("USA", 3), (" USA", 1)]


def test_negative_reason_distribution_any_sentiment(j):
    assert rows_of(reports.negative_reason_distribution(j)) == [("Late", 5), ("Bags", 3), ("Seat", 1)]


def test_distinct_airlines(j):
    assert rows_of(reports.distinct_airlines(j)) == [("A",), ("B",)]


def test_table_shape(j):
    assert rows_of(reports.judgments_shape(j)) == [(12, 15)]


def test_detail_charts_page_long_form(j):
    rows = rows_of(reports.detail_charts_page(j))
    charts = {}
    for chart, label, series, value in rows:
        charts.setdefault(chart, []).append((label, series, value))
    assert charts["negative_by_airline"] == [("B", "negative", 6.0), ("A", "negative", 4.0)]
    assert sorted(charts["sentiment_matrix"]) == sorted(
        [("B", "negative", 6.0), ("B", "neutral", 0.0), ("A", "negative", 4.0), ("A", "neutral", 0.0)])
    assert len(charts["top_complaint_countries"]) == 6
    assert charts["negative_reasons"] == [("Late", "count", 5.0), ("Bags", "count", 3.0), ("Seat", "count", 1.0)]
    trust = {label: value for label, _, value in charts["avg_trust_by_airline"]}
    assert trust["C"] is None and trust["A"] == pytest.approx(0.7775)


def test_empty_table_gives_zero_total(spark):
    empty = judgments_df(spark, [])
    assert rows_of(reports.delay_mentions_total(empty)) == [(0,)]
    assert rows_of(reports.delay_page(empty)) == [("total", None, 0)]
