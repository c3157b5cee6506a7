"""Stored tables: create-or-replace, stamped appends and reads.

A star table is a Parquet folder partitioned by ``load_id`` (the fact also by the
week of the event); every row also carries ``loaded_at``.  Appending a load writes only that load's partition with
dynamic partition overwrite, so repeating a load replaces its rows instead of
doubling them and leaves every other load untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schemas import LOAD_ID, LOADED_AT
from clickstar.session import file_system, list_folders, move_path, path_exists


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` scans files at or under ``path``."""
    fs, folder = file_system(df.sparkSession, path)
    target = fs.makeQualified(folder).toUri().getPath().rstrip("/")
    files = (unquote(urlsplit(f).path) for f in df.inputFiles())
    return any(f == target or f.startswith(target + "/") for f in files)


def create_table(df: DataFrame, path: str) -> None:
    """Create or replace the table at ``path`` with the rows of ``df``; a target that the query reads is refused."""
    if reads_path(df, path):
        raise ValueError(f"refusing to replace {path}: the query reads it")
    replace_table(df, path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` beside the table at ``path``, then put it in the table's place.

    Until all rows are written the old table stays as it is. It is then moved to a folder beside the new one,
    named ``<path>.replaced-<id>``, for the caller to keep or delete. If this stops between the two moves, the
    next read or replace puts the new table in place first.
    """
    finish_replace(df.sparkSession, path)
    spark, change = df.sparkSession, uuid.uuid4().hex
    old, new = path.rstrip("/"), f"{path.rstrip('/')}.new-{change}"
    df.write.partitionBy(*partition_by).parquet(new)
    if path_exists(spark, old):
        move_path(spark, old, f"{old}.replaced-{change}")
    move_path(spark, new, old)
    spark.catalog.refreshByPath(old)


def finish_replace(spark: SparkSession, path: str) -> None:
    """Put a fully written table in place whose replace stopped after the old one was moved away."""
    table = path.rstrip("/")
    if path_exists(spark, table):
        return
    parent, name = table.rsplit("/", 1)
    beside = {folder.rstrip("/").rsplit("/", 1)[-1] for folder in list_folders(spark, parent)}
    for change in (folder.removeprefix(f"{name}.replaced-") for folder in beside if folder.startswith(f"{name}.replaced-")):
        if f"{name}.new-{change}" in beside:
            move_path(spark, f"{table}.new-{change}", table)
            return


def append_load(
    df: DataFrame,
    path: str,
    load_id: int | None = None,
    loaded_at=None,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (LOAD_ID,),
) -> None:
    """Append rows by column list, stamped with ``load_id`` and ``loaded_at``.

    With ``load_id`` None the rows must already carry ``load_id`` and ``loaded_at``
    (several loads written at once).  Each load present in the output replaces
    that load's partition and nothing else.  With ``load_id`` the partition is
    replaced even if there are no rows, so a retry never keeps old ones.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in (LOAD_ID, LOADED_AT)]
    if load_id is not None:
        df = df.select(
            *cols,
            F.lit(loaded_at).cast("timestamp_ntz").alias(LOADED_AT),
            F.lit(load_id).cast("long").alias(LOAD_ID),
        )
    else:
        df = df.select(*cols, F.col(LOADED_AT).cast("timestamp_ntz"), F.col(LOAD_ID).cast("long"))
    if load_id is not None:
        df.drop(LOAD_ID).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{LOAD_ID}={load_id}")
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_loads(like: DataFrame, path: str, load_ids: Sequence[int], partition_by: Sequence[str] = (LOAD_ID,)) -> None:
    """Empty the partitions of the given loads where they exist, so that a retry without rows for them keeps none."""
    spark = like.sparkSession
    empty = _no_rows(spark, like.schema).drop(*partition_by)
    for n in load_ids:
        partitions = [f"{path.rstrip('/')}/{LOAD_ID}={n}"]
        partitions = [p for p in partitions if path_exists(spark, p)]
        for _ in partition_by[1:]:
            partitions = [inner for p in partitions for inner in list_folders(spark, p)]
        for partition in partitions:
            empty.write.mode("overwrite").parquet(partition)


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table, made by Spark alone, which sees from the filter that joins with it need no shuffle."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)).where(F.lit(False))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with a fixed schema; a table never written reads as empty."""
    finish_replace(spark, path)
    if not path_exists(spark, path):
        return _no_rows(spark, schema)
    return spark.read.schema(schema).parquet(path)
