"""Partitioning helpers for CPU-heavy row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    A scan gets one task per file split; a small table stored as a single row group is one
    task, however many cores there are. Text cleaning and tokenising cost far more than moving
    a row, so such inputs are spread round-robin first. A scan that already has enough
    partitions (any large table) is returned unchanged, without a shuffle.

    Meant for scans and filters of scans: counting the partitions of a plan that holds a
    shuffle would make adaptive execution run that shuffle early.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
