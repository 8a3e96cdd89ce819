"""Intermediate results as files in the shared checkpoint folder, for loops and repeated use."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from contrail.session import shared_dir

# Folders of the tables that `cut` has stored in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def cut(df: DataFrame) -> DataFrame:
    """Compute a result once, store it in the shared checkpoint folder and read it back.

    Plans on top start from the size of the stored files. A plain checkpoint would keep the
    size that Spark guessed for the plan, and such guesses multiply with every join in a loop.
    """
    path = shared_dir(df.sparkSession, "part")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from :func:`cut` that nothing will read again."""
    for table in tables:
        path = _FOLDERS.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def laid_out(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows on the executors' disks, those with equal keys together, until ``unpersist``.

    Joins and groupings by all of the keys then move none of these rows, however often they run.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys).persist(StorageLevel.DISK_ONLY)
