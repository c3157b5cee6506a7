"""Replacing and re-appending stored tables must never lose rows that are still needed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.sources.tables import append_load, create_table, replace_table

NOW = dt.datetime(2024, 1, 2)


def test_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "a table")
    create_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), path)
    assert spark.read.parquet(path).count() == 3


def test_table_with_a_space_in_its_path_is_refused_when_read(spark, tmp_path):
    path = str(tmp_path / "a table")
    create_table(spark.range(3), path)
    with pytest.raises(ValueError, match="refusing"):
        create_table(spark.read.parquet(path), path)
    create_table(spark.range(4), path)
    assert spark.read.parquet(path).count() == 4


def test_empty_retry_clears_its_load_only(spark, tmp_path):
    path = str(tmp_path / "loads")
    for load in (1, 2):
        append_load(spark.range(load), path, load_id=load, loaded_at=NOW)
    append_load(spark.range(0), path, load_id=2, loaded_at=NOW)
    assert [r.load_id for r in spark.read.parquet(path).select("load_id").collect()] == [1]
