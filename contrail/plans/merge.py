"""Bring stored judgments up to date from newer exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.crowd import one_row_per_judgment


def _changes(exports: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Per judgment in any export: each column's value in the last export that has both, and that export's number.

    A value is wrapped, so that a null from an export differs from a column that no export gives.
    """
    tables = []
    for number, export in enumerate(exports, 1):
        values = [F.struct(F.lit(number).alias("number"), F.col(name).alias("value")).alias(name) for name in columns if name in export.columns]
        tables.append(export.where("judgment_id is not null").select("judgment_id", F.lit(number).alias("number"), *values))
    together = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)
    given = [name for name in columns if name in together.columns]
    return together.groupBy("judgment_id").agg(F.max("number").alias("_number"), *[F.max_by(name, F.col(f"{name}.number")).alias(f"_{name}") for name in given])


def merge_exports(stored: DataFrame, exports: Sequence[DataFrame]) -> DataFrame:
    """The stored judgments, corrected and extended by exports that take effect one after the other.

    An export's record replaces the values of the judgment with its ``judgment_id``, with nulls too, or
    adds a judgment. Columns that an export lacks keep their value; they are null in a judgment it adds.
    ``last_export`` is the number, from 1, of the last export that held the judgment, else 0. Copies of a
    judgment become one row, and merging the same exports again changes nothing. A record without a
    ``judgment_id`` names no judgment and has no effect.

    However many exports there are, their records are reduced to one change per judgment first. Stored
    rows are then joined with the changes once, which Spark broadcasts when they are few.
    """
    columns = [name for name in stored.columns if name not in ("judgment_id", "last_export")]
    changes = _changes(exports, columns)
    given = [name for name in columns if f"_{name}" in changes.columns]
    kept = one_row_per_judgment(stored)
    changed = lambda name: F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.value")).otherwise(F.col(name)) if name in given else F.col(name)
    before = F.col("last_export") if "last_export" in stored.columns else F.lit(0)
    corrected = kept.join(changes, "judgment_id", "left").select(
        "judgment_id", *[changed(name).alias(name) for name in columns], F.coalesce("_number", before).cast("int").alias("last_export"))
    new = changes.join(stored.select("judgment_id"), "judgment_id", "left_anti")
    added = new.select("judgment_id", *[F.col(f"_{name}.value").alias(name) for name in given], F.col("_number").alias("last_export"))
    return corrected.unionByName(added, allowMissingColumns=True)
