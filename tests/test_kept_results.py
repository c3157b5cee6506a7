"""Intermediate results that are kept as files."""

import time

from pyspark.sql import functions as F

from clickstar.session import FREE_SHUFFLES, cut_lineage


def test_shuffle_files_go_once_their_result_is_kept(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    kept = cut_lineage(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert kept.count() == 7 and spark.conf.get(FREE_SHUFFLES) == "false"
