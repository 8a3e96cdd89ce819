"""Operators against brute-force versions: medians, modes, ranks, paging, pivots, rounding."""

import random
import statistics
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.numeric import decimal_mean_half_up, percent_half_even, percent_half_up
from contrail.operators.relational import (
    approx_median_by,
    exact_median_by,
    mode_per_group,
    paginate,
    pivot_counts,
    top_k_per_group,
)
from helpers import rows_of


def _values(seed, n_hot=3000):
    rng = random.Random(seed)
    rows = [("hot", Decimal(rng.randint(5000, 10000)) / 10000) for _ in range(n_hot)]
    rows += [(f"g{rng.randint(0, 20)}", Decimal(rng.randint(0, 40)) / 8) for _ in range(1500)]
    rows += [("ties", Decimal("0.5"))] * 4 + [("ties", Decimal("0.75"))] * 4
    rows += [("single", Decimal("0.1234"))] + [(None, Decimal("1"))] * 3 + [("g1", None)] * 5
    return rows


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_exact_median_matches_statistics_median(spark, partitions):
    rows = _values(partitions)
    df = spark.createDataFrame(rows, "g string, v decimal(27,15)")
    got = {r[0]: (r[1], r[2]) for r in rows_of(exact_median_by(df, "g", "v", partitions=partitions))}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g][0] == len(vs)
        assert got[g][1] == statistics.median(vs), g


def test_approx_median_rank_within_bound(spark):
    rows = _values(3)
    df = spark.createDataFrame(rows, "g string, v decimal(27,15)")
    for g, n, approx in rows_of(approx_median_by(df, "g", "v", accuracy=10000)):
        vs = sorted(v for gg, v in rows if gg == g and v is not None)
        assert n == len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == approx]
        assert ranks, (g, approx)
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_mode_prefers_larger_count_then_smallest_then_null_last(spark):
    counts = spark.createDataFrame(
        [("a", "x", 2), ("a", "y", 2), ("a", None, 2), ("b", None, 5), ("b", "z", 1), ("c", None, 1)],
        "g string, item string, count long")
    got = {r[0]: r[1:] for r in rows_of(mode_per_group(counts, "g", "item"))}
    assert got == {"a": ("x", 2), "b": (None, 5), "c": (None, 1)}


def test_rank_keeps_ties(spark):
    counts = spark.createDataFrame([("a", "p", 3), ("a", "q", 3), ("a", "r", 1), ("a", "s", 1)],
                                   "g string, item string, count long")
    got = sorted(r[1] for r in rows_of(top_k_per_group(counts, "g", "item", k=2)))
    assert got == ["p", "q"]
    assert len(rows_of(top_k_per_group(counts, "g", "item", k=3))) == 4


@settings(max_examples=15, deadline=None)
@given(n=st.integers(0, 60), per_page=st.integers(1, 9))
def test_pages_cover_each_row_once(spark, n, per_page):
    df = spark.range(n).withColumnRenamed("id", "row_id").repartition(3)
    pages = -(-n // per_page)
    seen = []
    for page in range(1, pages + 2):
        seen += [r[0] for r in rows_of(paginate(df, [F.col("row_id")], page, per_page))]
    assert seen == list(range(n))


def test_page_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        paginate(spark.range(3), ["id"], 0, 5)


def test_pivot_fills_missing_cells_with_zero(spark):
    counts = spark.createDataFrame([("A", "negative", 4), ("B", "neutral", 2)], "airline string, s string, count long")
    got = sorted(rows_of(pivot_counts(counts, "airline", "s", ["negative", "neutral", "positive"])))
    assert got == [("A", 4, 0, 0), ("B", 0, 2, 0)]


@settings(max_examples=40, deadline=None)
@given(part=st.integers(0, 10 ** 9), extra=st.integers(0, 10 ** 9))
def test_percent_rounding_matches_decimal_arithmetic(spark, part, extra):
    whole = part + extra + 1
    row = spark.range(1).select(
        percent_half_up(F.lit(part), F.lit(whole)).alias("up"),
        percent_half_even(F.lit(part), F.lit(whole)).alias("even")).first()
    exact = Decimal(part) * 100 / Decimal(whole)
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, localcontext
    with localcontext() as ctx:
        ctx.prec = 60
        exact = Decimal(part) * 100 / Decimal(whole)
        assert row["up"] == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["even"] == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def test_exact_halves(spark):
    row = spark.range(1).select(
        percent_half_up(F.lit(1), F.lit(8)).alias("a"), percent_half_even(F.lit(1), F.lit(32)).alias("b"),
        percent_half_even(F.lit(0), F.lit(0)).alias("c"),
        decimal_mean_half_up(F.lit(Decimal("1.610")).cast("decimal(27,15)"), F.lit(2), 15).alias("d"),
        decimal_mean_half_up(F.lit(Decimal("1.609999994")).cast("decimal(27,15)"), F.lit(2), 15).alias("e"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"], row["e"]) == (
        Decimal("12.50"), Decimal("3.12"), Decimal("0.00"), Decimal("0.81"), Decimal("0.80"))
