"""Relational building blocks: grouped counts, ranked top-k, modes, medians, paging, pivots.

Every aggregate here is expressed so that Spark can combine it map-side before the shuffle
(count, sum, min of a struct, approximate quantile sketches). Windows only ever run over
already-aggregated rows, and the exact median never gathers one group into one task: it
finds the middle ranks with prefix sums over range-partitioned distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """``COUNT(*)`` per group; a missing key is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def total_of_counts(counts: DataFrame, count_col: str = "count", name: str = "total") -> DataFrame:
    """One row holding the sum of the group counts, 0 when there are none."""
    return counts.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias(name))


def sort_by_measure(df: DataFrame, measure: str, keys: str | Sequence[str], nulls_first: bool = False) -> DataFrame:
    """Descending on the measure, then ascending on the keys with missing keys last."""
    m = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return df.orderBy(m, *[F.col(k).asc_nulls_last() for k in _cols(keys)])


def top_k_per_group(counts: DataFrame, group: str | Sequence[str], item: str, k: int = 5,
                    measure: str = "count") -> DataFrame:
    """Rows whose ``RANK`` by descending measure within the group is at most k; ties are kept.

    Equal measures share a rank and the next rank skips, so a group can keep more than k rows.
    The window runs over already-aggregated counts; Spark limits each group on both sides of
    the shuffle.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(F.col(measure).desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def mode_per_group(counts: DataFrame, group: str | Sequence[str], item: str, measure: str = "count",
                   name: str | None = None) -> DataFrame:
    """Per group, the item with the largest measure; ties go to the smallest item, missing last.

    A missing item can win. Expressed as the minimum of (-measure, item is null, item), which
    Spark aggregates map-side, so no group is sorted as a whole.
    """
    name = name or item
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(item).isNull().alias("isnull"),
                          F.col(item).alias("item")))
    return (counts.groupBy(*_cols(group)).agg(best.alias("_best"))
            .select(*_cols(group), F.col("_best.item").alias(name), (-F.col("_best.neg")).alias(measure)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    out = left.join(right, cond, "inner")
    return out.select(*[left[k] for k in keys], *[left[c] for c in left.columns if c not in keys],
                      *[right[c] for c in right.columns if c not in keys])


def exact_median_by(df: DataFrame, group: str | Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle ones.

    Returns the group columns, ``n`` (rows with a value) and ``median`` (an exact decimal for
    decimal input). Missing values are skipped.

    Plan: count rows per (group, value), which Spark combines map-side; range-partition those
    distinct pairs by (group, value); take running sums inside each range partition and add the
    totals of earlier partitions of the same group. Each task holds one range partition, so a
    group far larger than a task (a hot key) spans many tasks. The range-partitioned pairs are
    checkpointed so that both uses see the same partition of every pair, even after a lost task.
    """
    keys = _cols(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    return median_of_counts(counts, keys, value, "_cnt", partitions)


def median_of_counts(counts: DataFrame, group: str | Sequence[str], value: str, count: str = "count",
                     partitions: int | None = None) -> DataFrame:
    """As :func:`exact_median_by`, from the number of rows of each (group, value)."""
    keys = _cols(group)
    spark = counts.sparkSession
    checkpoint_root(spark)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.select(*keys, value, F.col(count).alias("_cnt")).repartitionByRange(nparts, *keys, value)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    part_totals = ranged.groupBy("_part", *keys).agg(F.sum("_cnt").alias("_ptot"))
    by_group = Window.partitionBy(*keys)
    offsets = part_totals.select(
        "_part", *keys,
        F.coalesce(F.sum("_ptot").over(by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_ptot").over(by_group).alias("_n"))
    local = ranged.withColumn(
        "_local", F.sum("_cnt").over(Window.partitionBy("_part", *keys).orderBy(value)
                                     .rowsBetween(Window.unboundedPreceding, 0)))
    joined = _null_safe_join(local, offsets, ["_part", *keys])
    cum = F.col("_offset") + F.col("_local")
    lo = F.call_function("div", F.col("_n") + 1, F.lit(2).cast("long"))
    hi = F.call_function("div", F.col("_n"), F.lit(2).cast("long")) + 1
    is_lo = (cum - F.col("_cnt") < lo) & (lo <= cum)
    is_hi = (cum - F.col("_cnt") < hi) & (hi <= cum)
    middle = (joined.where(is_lo | is_hi)
              .groupBy(*keys)
              .agg(F.max("_n").alias("n"),
                   F.max(F.when(is_lo, F.col(value))).alias("_lo"),
                   F.max(F.when(is_hi, F.col(value))).alias("_hi")))
    return middle.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / F.lit(2)).alias("median"))


def approx_median_by(df: DataFrame, group: str | Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch, with the exact row count.

    The returned value is one of the group's values whose rank is within ``n / accuracy`` of
    the middle. Sketches are built map-side and merged, so hot groups cost no more than others.
    """
    keys = _cols(group)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.percentile_approx(value, 0.5, accuracy).alias("approx_median")))


def paginate(df: DataFrame, order_by: Sequence[Column | str], page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of rows, numbered from 1, in a total order given by a unique sort key.

    A page past the end is empty; a page below 1 or a non-positive page size is an error.
    """
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if per_page < 1:
        raise ValueError(f"per_page must be at least 1, got {per_page}")
    return df.orderBy(*order_by).offset((page - 1) * per_page).limit(per_page)


def page_by_key(df: DataFrame, key: str, page: int = 1, per_page: int = 20, width: int = 10_000) -> DataFrame:
    """As :func:`paginate` in order of a whole-number key, without sorting the rows of earlier pages.

    Rows are counted per range of ``width`` keys, which reads the key column only. The counts tell
    in which ranges the page lies, and only their rows are read and sorted. A null key is on no page.
    """
    start = (page - 1) * per_page
    if page < 1 or per_page < 1:
        return paginate(df, [key], page, per_page)
    place = F.floor(F.col(key) / width)
    counts = df.where(F.col(key).isNotNull()).groupBy(place.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    upto = counts.withColumn("_upto", F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)))
    hit = upto.where((F.col("_upto") > start) & (F.col("_upto") - F.col("_n") < start + per_page)).agg(
        F.min("_range").alias("low"), F.max("_range").alias("high"), F.min(F.col("_upto") - F.col("_n")).alias("before")).first()
    if hit.low is None:
        return df.limit(0)
    rows = df.where(F.col(key).between(hit.low * width, (hit.high + 1) * width - 1))
    return rows.orderBy(key).offset(start - hit.before).limit(per_page)


def pivot_counts(counts: DataFrame, key: str, column: str, values: Sequence[str],
                 measure: str = "count") -> DataFrame:
    """Wide form of a long count table: one row per key, one column per listed value, 0 when empty."""
    wide = counts.groupBy(key).pivot(column, list(values)).agg(F.sum(measure))
    return wide.select(key, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column, a missing value once, ascending with missing last."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())
