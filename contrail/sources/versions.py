"""Tables that are replaced while others read them.

Every version lies in a folder of its own below the table's path. A version counts once Spark has
marked it complete, so readers see the last complete one: never none, never half of one, and the old
one if a run fails. A job can therefore also replace a table that it reads itself.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """A table at ``path``, whose current version is the newest complete one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._published: list[str] = []

    def _hadoop(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> str | None:
        """The folder of the current version; None before the first is complete."""
        folder, system = self._hadoop(self.path)
        if not system.exists(folder):
            return None
        names = sorted((status.getPath().getName() for status in system.listStatus(folder)), reverse=True)
        complete = (name for name in names if name.startswith("v") and system.exists(self._hadoop(f"{self.path}/{name}/_SUCCESS")[0]))
        return next((f"{self.path}/{name}" for name in complete), None)

    def publish(self, df: DataFrame) -> None:
        """Replace the table by these rows.

        Of the versions that this object has published, the last two stay, the older one for
        readers that have just begun. Versions of other runs are never deleted.
        """
        version = f"{self.path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(version)
        self._published.append(version)
        while len(self._published) > 2:
            folder, system = self._hadoop(self._published.pop(0))
            system.delete(folder, True)

    def read(self, schema: T.StructType | str | None = None) -> DataFrame:
        """The current version; with a schema, a table that has none yet reads as empty."""
        version = self.current()
        if version is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        if version is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        reader = self.spark.read
        return (reader.schema(schema) if schema is not None else reader).parquet(version)
