"""Source tables of a data folder and the batches the jobs share.

A data folder holds one Parquet file per source table: ``shop_events`` (parsed
rows of event files), ``inbox_files`` (every object of the inbox),
``csv_lines`` (verbatim lines of export files) and ``load_runs`` (the load
schedule).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.cleaning import apply_null_tokens, fill_null
from clickstar.plans.batches import attach_loads
from clickstar.schemas import DEFAULT_BRAND, LANDING_COLUMNS, LOAD_ID, LOADED_AT
from clickstar.sources import exports

# Loads run at or before this instant form batch A, later loads batch B.
BATCH_A_LAST_RUN = _dt.datetime(2024, 2, 15, 1, 15, 0)
# Stamp of the load that folds batch B in, in the two-batch jobs.
BATCH_B_RUN = _dt.datetime(2024, 4, 2, 1, 15, 0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "shop_events")


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows of the event files, still carrying ``file_id``."""
    raw = shop_events(spark, data_dir)
    cleaned = fill_null(raw, "brand", DEFAULT_BRAND).select(*LANDING_COLUMNS, "file_id")
    return apply_null_tokens(cleaned)


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows: cleaned events staged and read back."""
    return landed_events(spark, data_dir).select(*LANDING_COLUMNS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the export files; copies of one (file, line number) count once."""
    return table(spark, data_dir, "csv_lines").dropDuplicates(["file_id", "line_no"])


def checked_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.check_files(export_lines(spark, data_dir), exports.header_by_line_no())


def event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows of event files with the load that picks up their file."""
    return attach_loads(
        landed_events(spark, data_dir), table(spark, data_dir, "inbox_files"), table(spark, data_dir, "load_runs")
    )


def export_batches(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Landed rows of loadable export files with the load that picks up their file.

    ``lines`` are the checked export lines, for a caller that has them.
    """
    rows, _ = exports.ingest_files(checked_export_lines(spark, data_dir) if lines is None else lines)
    return attach_loads(rows, table(spark, data_dir, "inbox_files"), table(spark, data_dir, "load_runs"))


def schedule_batches(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Every load's batch: event-file rows plus export-file rows (of the checked ``lines``, if given), by file arrival."""
    cols = [*LANDING_COLUMNS, LOAD_ID, LOADED_AT]
    both = event_batches(spark, data_dir).select(*cols).unionByName(export_batches(spark, data_dir, lines).select(*cols))
    return both.where(F.col(LOAD_ID).isNotNull())


def batch_a(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = event_batches(spark, data_dir)
    return rows.where(F.col(LOADED_AT) <= F.lit(BATCH_A_LAST_RUN)).select(*LANDING_COLUMNS)


def batch_b(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = event_batches(spark, data_dir)
    return rows.where(F.col(LOADED_AT) > F.lit(BATCH_A_LAST_RUN)).select(*LANDING_COLUMNS)


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "load_runs")
