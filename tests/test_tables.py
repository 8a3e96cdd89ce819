"""Stored tables of several files, and raw export files in a folder."""

import pytest
from pyspark.sql import types as T
from contrail.sources.tables import SchemaMismatch, read_table

DECLARED = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


@pytest.mark.parametrize("odd_one", [0, 1, 2])
def test_a_file_with_another_type_fails_the_read(spark, scratch, odd_one):
    for i in range(3):
        kind = "int" if i == odd_one else "long"
        spark.sql(f"select cast({i} as {kind}) id, 'a' name").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/t", DECLARED)


@pytest.mark.parametrize("odd_one", [0, 1, 2])
def test_a_file_that_lacks_a_column_fails_the_read(spark, scratch, odd_one):
    for i in range(3):
        columns = "id" if i == odd_one else "id, 'a' name"
        spark.sql(f"select {columns} from (select {i}L id)").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match="missing column name in .*parquet"):
        read_table(spark, f"{scratch}/t", DECLARED)


def test_files_that_only_spark_can_open_are_checked_too(spark, scratch):
    for columns in ("1L id, 'a' name", "2L id"):
        spark.sql(f"select {columns}").coalesce(1).write.mode("append").parquet(f"{scratch}/a folder")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.files.link./t", f"file://{scratch}")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_table(spark, "viewfs://files/t/a folder", DECLARED)


def test_partition_columns_need_not_be_in_the_files(spark, scratch):
    spark.sql("select 1L id, 'a' name union all select 2L, 'b'").write.partitionBy("name").parquet(f"{scratch}/t")
    assert {tuple(r) for r in read_table(spark, f"{scratch}/t", DECLARED).collect()} == {(1, "a"), (2, "b")}


def test_several_equal_files_read_whole(spark, scratch):
    for i in range(3):
        spark.sql(f"select {i}L id, 'a' name").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    assert sorted(r.id for r in read_table(spark, f"{scratch}/t", DECLARED).collect()) == [0, 1, 2]


@pytest.fixture()
def exports(tmp_path):
    """Two export files made up for the test, and one file that is no export."""
    header = "_id,_unit_id,_worker_id,airline_sentiment,airline,text"
    for name, number in (("a.csv", 1), ("b.csv", 2)):
        (tmp_path / name).write_text(f"{header}\n{number},10,20,negative,Delta,late again\n")
    (tmp_path / "notes.txt").write_text("not an export")
    return str(tmp_path)
