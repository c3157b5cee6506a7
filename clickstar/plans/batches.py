"""Which scheduled load picks up each inbox file, and so each landed row.

Load ``n`` takes the files that arrived after load ``n - 1`` ran (any time,
for the first load) and at or before its own run.  Matching a file to its run
window is a range condition; rather than compare every file with every run,
each run window is spread over the calendar days it covers and files join it
on their arrival day, then the exact bounds are checked.  The day table has
one row per run and covered day, so its size is bounded by the schedule, not
by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.schemas import LOAD_ID, LOADED_AT
from clickstar.session import stored

#: The loads of so many files, some 100 MB in memory, are sent to every task at most.
MOST_BROADCAST_FILES = 2_000_000


def run_windows(runs: DataFrame) -> DataFrame:
    """load_id, run_at and prev_run_at (NULL for the first load)."""
    w = Window.orderBy("run_at", LOAD_ID)
    return runs.select(LOAD_ID, "run_at", F.lag("run_at").over(w).alias("prev_run_at"))


def assign_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """file_id, load_id and loaded_at (the run's ``run_at``) for every file some run picks up."""
    windows = run_windows(runs)
    first_day = runs.agg(F.min(F.to_date("run_at"))).first()[0]
    if first_day is None:
        return files.select("file_id", F.lit(None).cast("long").alias(LOAD_ID), F.lit(None).cast("timestamp_ntz").alias(LOADED_AT)).limit(0)
    days = windows.select(
        LOAD_ID,
        "run_at",
        "prev_run_at",
        F.explode(
            F.sequence(F.to_date(F.coalesce("prev_run_at", "run_at")), F.to_date("run_at"))
        ).alias("day"),
    )
    f = files.select("file_id", "arrived_at", F.greatest(F.to_date("arrived_at"), F.lit(first_day)).alias("day"))
    in_window = (F.col("prev_run_at").isNull() | (F.col("arrived_at") > F.col("prev_run_at"))) & (
        F.col("arrived_at") <= F.col("run_at")
    )
    return f.join(days, "day").where(in_window).select("file_id", LOAD_ID, F.col("run_at").alias(LOADED_AT))


def attach_loads(rows: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows carrying ``file_id`` with the ``load_id`` and ``loaded_at`` of their file's run.

    Rows of a file no run picks up keep NULL stamps.  The loads of the files are
    found first and counted: up to ``MOST_BROADCAST_FILES`` are sent to all tasks, so
    that the rows stay where they are and a file holding a large share of them is no
    hot spot.  With more files, Spark chooses the join.
    """
    found = stored(assign_files(files, runs), "file-loads")
    small = found.count() <= MOST_BROADCAST_FILES
    return rows.join(F.broadcast(found) if small else found, "file_id", "left")
