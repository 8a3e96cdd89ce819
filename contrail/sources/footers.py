"""Which files of a Parquet table lack a column, by the footer of every single file.

The schema of a table is that of one file or of all files together, so it cannot show that one file
has a gap, and a scan fills such a gap with nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small jobs that run side by side for files in stores that only Spark can open.
PARALLEL_READS = 32


def _lacking(file: str, stored: Iterable[str], columns: Iterable[str]) -> list[str]:
    """The columns that are neither stored in the file nor part of its path, as partition columns are."""
    return [column for column in columns if column not in stored and f"/{column}=" not in file]


def _gaps(files: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file and column that it lacks; ``column`` is null for a file that pyarrow cannot open."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gaps = []
            for file in batch["file"]:
                try:
                    store, path = fs.FileSystem.from_uri(file)
                    with store.open_input_file(path) as stream:
                        names = set(pq.read_schema(stream).names)
                except (OSError, pa.ArrowException):
                    gaps.append((file, None))
                else:
                    gaps += [(file, column) for column in _lacking(file, names, columns)]
            yield pd.DataFrame(gaps, columns=["file", "column"], dtype=object)

    return files.mapInPandas(read, "file string, column string")


def missing_columns(spark: SparkSession, files: Sequence[str], columns: Sequence[str]) -> dict[str, str]:
    """The columns that at least one file lacks, each with one such file.

    Executors read the footers, and only gaps come back. Files in a store that pyarrow does not know
    are looked up through Spark, one small job each.
    """
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    unread_files = F.collect_list(F.when(F.col("column").isNull(), F.col("file")))
    rows = _gaps(listed, list(columns)).groupBy("column").agg(F.min("file").alias("file"), unread_files.alias("unread")).collect()
    missing = {row.column: row.file for row in rows if row.column is not None}
    unread = [file for row in rows for file in row.unread]
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        for file, names in zip(unread, pool.map(lambda file: spark.read.parquet(unquote(file)).columns, unread)):
            missing |= {column: file for column in _lacking(file, names, columns)}
    return missing
