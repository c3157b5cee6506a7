"""Shared storage for intermediate results, and small file-system helpers.

Intermediate results live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path, so a lost executor
can always re-read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

#: Has Spark remove the shuffle files of the queries made under it once they have run.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the one the session names, else one in its warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where a plan must be evaluated exactly once (sampled range bounds) or is
    read several times; a recomputation after an executor loss reads the files.
    The shuffle files behind it are of no more use then, and Spark removes them at once.
    """
    checkpoint_root(df.sparkSession)
    with _SETTING, setting(df.sparkSession, FREE_SHUFFLES, "true"):
        once = df.select("*")
    return once.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet files in the shared checkpoint folder and read it back.

    As ``cut_lineage`` for large tables: the files are smaller than a checkpoint, and each reader takes only its columns.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value inside the block. A stream started there keeps it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def lists_many_files(run: Callable) -> Callable:
    """Let a function whose first argument is the session list the files of a pattern by a few tasks, not one for each file."""

    @wraps(run)
    def listing(spark: SparkSession, *args, **kwargs):
        tasks = str(4 * spark.sparkContext.defaultParallelism)
        with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
            return run(spark, *args, **kwargs)

    return listing


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path in it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full names of the plain files directly inside ``folder``."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full names of the files and folders that match a glob pattern, found in one call."""
    fs, p = file_system(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or ()]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Full names of the folders directly inside ``folder``."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` on the same file system."""
    move_paths(spark, [(src, dst)])


def move_paths(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each first path to the second, all on one file system; many moves run side by side."""
    if not moves:
        return
    fs, _ = file_system(spark, moves[0][0])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in {dst.rstrip("/").rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(path(folder))

    def move(pair: tuple[str, str]) -> None:
        if not fs.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(max_workers=min(len(moves), 16)) as pool:
        list(pool.map(move, moves))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
