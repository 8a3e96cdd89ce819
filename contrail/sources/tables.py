"""Stored tables: strict scans with declared schemas, and the create / append / replace sinks.

Tables are Parquet folders addressed by path, which works the same on local disk and on
shared cluster storage, or JDBC tables for a relational store. The folder of a set of tables
holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schema as S
from contrail.session import path_exists
from contrail.sources.footers import missing_columns


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _strip_nullability(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _merged(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the schema of all its files, whose footers the executors read."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:  # the merge fails with an error that PySpark leaves as it is
        if "CANNOT_MERGE" in str(error.java_exception):
            raise SchemaMismatch(f"{path}: files differ in the type of a column: {error.java_exception}") from error
        raise


def read_table(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table and return exactly the declared columns, in declared order.

    The stored schema must carry every declared column with the declared type; otherwise the
    scan fails instead of yielding nulls. That holds for every single file of a table. Extra
    stored columns are not read.
    """
    stored = spark.read.format(fmt).load(path)
    files = stored.inputFiles() if fmt == "parquet" else []
    if len(files) > 1:
        stored = _merged(spark, path)
    found = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if len(files) > 1 and not problems:
        problems = [f"missing column {column} in {file}" for column, file in missing_columns(spark, files, declared.names).items()]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.format(fmt).schema(declared).load(path).select(*declared.names)


class Tables:
    """The tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def judgments(self) -> DataFrame:
        return read_table(self.spark, self.path("judgments"), S.JUDGMENTS)

    def csv_uploads(self) -> DataFrame:
        return read_table(self.spark, self.path("csv_uploads"), S.CSV_UPLOADS)

    def gold_tweets(self) -> DataFrame:
        return read_table(self.spark, self.path("gold_tweets"), S.GOLD_TWEETS)

    def senses(self) -> DataFrame:
        return read_table(self.spark, self.path("senses"), S.SENSES)


def relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's path below a folder, both as the file system spells them."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = system.makeQualified(hadoop)
    root = (whole.getParent() if system.exists(whole) and system.getFileStatus(whole).isFile() else whole).toString().rstrip("/") + "/"
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 2**31 - 1)).otherwise(path)


def read_export_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Raw export files of a folder and its subfolders, one row each, in the form that every upload job takes.

    ``path`` is relative to the folder; ``names`` is a pattern that file names must match.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", names).option("recursiveFileLookup", True).load(folder)
    return files.select(relative_path(spark, folder, F.col("path")).alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as UTF-8 CSV files, each with a header unless told otherwise, from which every text comes back character for character.

    A missing value and an empty text are both written as an empty field.
    """
    exact = {"header": header, "quoteAll": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**exact).csv(path)


def with_row_key(df: DataFrame, name: str = "_row_key") -> DataFrame:
    """Add a key that is unique and stable for every stored row of a file-based scan.

    The key is the file path and the row's index within that file, from Spark's file
    metadata, so recomputing a lost partition gives every row the same key again. Exact
    copies of a row (a table without a primary key can hold them) still get distinct keys.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def create_table(spark: SparkSession, path: str, declared: T.StructType) -> bool:
    """Create an empty table with the declared schema unless one exists; True if created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], declared).write.mode("errorifexists").parquet(path)
    return True


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table; there is no key, so running again adds the rows again."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table's rows with these rows."""
    df.write.mode("overwrite").parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a relational table over JDBC, split into parallel range reads when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Append to (``mode='append'``) or replace (``mode='overwrite'``) a relational table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
