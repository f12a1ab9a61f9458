"""Tables written with one folder per value; all rows are made up."""

import os

import pytest

from tonnage.sinks import storage

ROWS = [("/G/Côte d'A: [1]=50%/x", 2020, "a", 1.5), ("/G/Côte d'A: [1]=50%/x", 2030, None, None), ("/", 2020, "b", 2.0), (None, 2020, "c", 3.0)]


def test_folders_are_read_back_as_written(spark, scratch):
    table = spark.createDataFrame(ROWS * 3, "path string, year int, name string, value double")
    storage.write_folders(table, f"{scratch}/out", "path", "year", by=["path"])
    back = spark.read.schema(table.schema).parquet(f"{scratch}/out").select(*table.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    # The folders are named as Spark names them.
    table.write.partitionBy("path", "year").parquet(f"{scratch}/plain")
    folders = lambda top: sorted(os.path.relpath(d, top) for d, _, files in os.walk(top) if any(f.endswith(".parquet") for f in files))
    assert folders(f"{scratch}/out") == folders(f"{scratch}/plain") and len(folders(f"{scratch}/out")) == 4
    with pytest.raises(FileExistsError):
        storage.write_folders(table, f"{scratch}/out", "path")


def test_each_folder_has_one_complete_file(spark, scratch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        storage.write_folders(spark.range(100).selectExpr("id % 3 AS k", "id"), f"{scratch}/out", "k")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [os.listdir(f"{scratch}/out/k={k}") for k in range(3)] == [["part-0.parquet"]] * 3
    assert spark.read.parquet(f"{scratch}/out").count() == 100


def test_an_empty_table_leaves_an_empty_folder(spark, scratch):
    storage.write_folders(spark.range(0).selectExpr("id", "id AS k"), f"{scratch}/out", "k")
    assert os.listdir(f"{scratch}/out") and not storage.is_empty_or_missing(spark, f"{scratch}/out")
