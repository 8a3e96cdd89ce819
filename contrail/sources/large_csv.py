"""One CSV file of any size, parsed by many tasks although its fields may hold line breaks.

Spark splits the file at line ends, which are not always record ends. A line starts a record when an
even number of quotes stands before it in the whole file. The first pass counts quotes and
possible record starts in each split; running totals over the splits, one row each, then tell every
task how its split begins. The second pass parses the whole records of each split in place. The
third only looks for records that reach from one split into another; a shuffle puts these together.

The file is UTF-8, and a field that holds a quote is quoted itself, as in every export written by
a CSV library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources import csv_records

cloudpickle.register_pickle_by_value(csv_records)

SPLITS = "block long, quotes long, outside long, inside long"
PIECES = "number long, block long, at long, text string"
RECORDS = "number long, fields array<string>"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file in order within each split, with the byte at which the split begins."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut where a split begins, with the quotes of each line and whether the line is blank."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
        for start, stop in zip(starts, np.append(starts, len(blocks))[1:]):
            part = batch.slice(start, stop - start)
            quotes = pc.count_substring(part["value"], '"').to_numpy().astype(np.int64)
            yield part, quotes, pc.is_in(part["value"], pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its quotes, and the records that begin in it if it starts outside or inside of quotes."""
    totals: dict[int, np.ndarray] = {}
    for part, quotes, blank in _stretches(batches):
        total = totals.setdefault(part["block"][0].as_py(), np.zeros(3, np.int64))
        odd = (total[0] + np.cumsum(quotes) - quotes) % 2 == 1
        total += [quotes.sum(), (~odd & ~blank).sum(), (odd & ~blank).sum()]
    rows = [[block, *total.tolist()] for block, total in totals.items()]
    yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, names=["block", "quotes", "outside", "inside"])


def _records(broken: bool):
    """The records of each split by number: the parsed fields of whole ones, or the pieces of ``broken`` ones in order."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, odd, number, rest, cut_off = None, False, 0, [], False
        for part, quotes, blank in _stretches(batches):
            if part["block"][0].as_py() != block:
                if rest and broken:
                    yield _pieces(number, block, 1, rest)
                block, odd, number = (part[name][0].as_py() for name in ("block", "odd", "before"))
                rest, cut_off = [], odd
            after = (odd + np.cumsum(quotes)) % 2 == 1
            before = np.append(odd, after[:-1])
            begun = np.cumsum(~before & ~blank)
            ends = np.flatnonzero(~after)
            odd = bool(after[-1])
            if not len(ends):
                rest.append(part["value"])
                number += int(begun[-1])
                continue
            at = 0
            if cut_off:  # the record that an earlier split began
                at, cut_off = int(ends[0]) + 1, False
                if broken:
                    yield _pieces(number, block, 0, [*rest, part["value"].slice(0, at)])
                rest = []
            end = int(ends[-1]) + 1
            if end > at and not broken:
                lines = [line for some in (*rest, part["value"].slice(at, end - at)) for line in some.to_pylist()]
                fields = list(csv_records.split_records("\n".join([*lines, ""])))
                first = number + (0 if rest else 1)
                yield pa.record_batch([pa.array(np.arange(first, first + len(fields))), pa.array(fields, pa.list_(pa.string()))], names=["number", "fields"])
            if end > at:
                rest = []
            if end < len(part):
                rest = [part["value"].slice(end)]
            number += int(begun[-1])
        if rest and broken:
            yield _pieces(number, block, 1, rest)

    return records


def _pieces(number: int, block: int, at: int, lines: list[pa.Array]) -> pa.RecordBatch:
    text = "\n".join(line for some in lines for line in some.to_pylist())
    return pa.record_batch([pa.array([value], kind) for value, kind in ((number, pa.int64()), (block, pa.int64()), (at, pa.int64()), (text, pa.string()))], names=["number", "block", "at", "text"])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = list(csv_records.split_records("\n".join([*batch["text"].to_pylist(), ""])))
        yield pa.record_batch([batch["number"], pa.array(fields, pa.list_(pa.string()))], names=["number", "fields"])


def _header(lines: DataFrame) -> list[str]:
    """The first record, which may itself hold line breaks."""
    n = 1
    while True:
        rows = [row.value for row in lines.head(n)]
        for end in range(1, len(rows) + 1):
            text = "\n".join(rows[:end])
            if text.strip("\r\n") and text.count('"') % 2 == 0:
                return next(csv_records.split_records(text.removeprefix("\ufeff") + "\n"))
        if len(rows) < n:
            return []
        n *= 4


def parsed_header(spark: SparkSession, path: str) -> Column:
    """The raw header names of a file as a constant."""
    return F.array(*map(F.lit, _header(_lines(spark, path)))).cast("array<string>")


def parse_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of one large file, in the form of :func:`contrail.sources.uploads.parse_uploads`."""
    lines = _lines(spark, path)
    splits = lines.mapInArrow(_count, SPLITS)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("odd"), F.col("inside")).otherwise(F.col("outside"))
    splits = splits.withColumn("begun", begun).withColumn("before", F.coalesce(F.sum("begun").over(earlier), F.lit(0)))
    # broadcast: one small row for each split of the file, and the lines keep their order
    lines_of = lines.join(F.broadcast(splits.select("block", "odd", "before")), "block")
    pieces = lines_of.mapInArrow(_records(broken=True), PIECES).groupBy("number").agg(F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("pieces"))
    joined = pieces.select("number", F.array_join("pieces.text", "\n").alias("text")).mapInArrow(_parse, RECORDS)
    return lines_of.mapInArrow(_records(broken=False), RECORDS).union(joined).select(
        F.lit(path).alias("source_path"), (F.col("number") - 1).alias("record_no"), parsed_header(spark, path).alias("header"), "fields", F.lit("UTF-8").alias("encoding"))
