"""Stored tables: create, replace and append commits, each seen whole by later readers."""

import os
import uuid

import pytest

from cohortlens.sources.store import APPEND, CREATE, REPLACE, StoredTable, save_stage


def _rows(df):
    return sorted(r.n for r in df.collect())


def test_create_replace_append(spark, tmp_path):
    path = os.path.join(str(tmp_path), "stage-" + uuid.uuid4().hex)
    first = spark.range(3).withColumnRenamed("id", "n")
    assert _rows(save_stage(spark, first, path, CREATE)) == [0, 1, 2]
    with pytest.raises(FileExistsError):
        save_stage(spark, first, path, CREATE)
    assert _rows(save_stage(spark, spark.range(5, 7).withColumnRenamed("id", "n"), path, APPEND)) == [0, 1, 2, 5, 6]
    assert _rows(save_stage(spark, spark.range(9, 10).withColumnRenamed("id", "n"), path, APPEND)) == [0, 1, 2, 5, 6, 9]
    assert _rows(StoredTable(spark, path).read()) == [0, 1, 2, 5, 6, 9]
    assert _rows(save_stage(spark, spark.range(1).withColumnRenamed("id", "n"), path, REPLACE)) == [0]
    assert _rows(StoredTable(spark, path).read()) == [0]
    with pytest.raises(ValueError):
        save_stage(spark, first, path, "upsert")


def test_uncommitted_folder_is_never_read(spark, tmp_path):
    path = os.path.join(str(tmp_path), "stage-" + uuid.uuid4().hex)
    table = StoredTable(spark, path)
    table.write(spark.range(2).withColumnRenamed("id", "n"))
    # A writer that stopped after its data but before its commit leaves a folder no commit names.
    spark.range(100, 105).withColumnRenamed("id", "n").write.parquet(os.path.join(path, "v=99999999999999999999-dead"))
    assert _rows(table.read()) == [0, 1]
    assert _rows(table.append(spark.range(7, 8).withColumnRenamed("id", "n"))) == [0, 1, 7]
