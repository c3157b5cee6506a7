"""Jobs over the star that the whole load schedule builds, and over its history.

The schedule's batches are the event-file rows and the loadable export-file
rows, each assigned to the run that picks up its file.  Load 1 is the first
build (with the brand backfill); every later load merges with plain equality.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.text import all_present
from clickstar.jobs.common import load_runs, schedule_batches
from clickstar.jobs.landing import lookback_instant
from clickstar.operators.fact import LOOKUP_FIELDS
from clickstar.operators.windows import rank_duplicates
from clickstar.plans.batches import run_windows
from clickstar.plans.history import as_of, restore, restore_star
from clickstar.plans.star import Star, apply_loads, replay_schedule, rows_added, schedule_batches_with_backfill, table_counts
from clickstar.schemas import BRAND, DIMENSIONS, EVENT, FACT_COLUMNS, FACT_NAME, LOAD_ID, LOADED_AT, USER
from clickstar.session import scratch_path, stored

# Cut-off of the history jobs: mid-February, just before that day's load.
HISTORY_CUTOFF = _dt.datetime(2024, 2, 15, 1, 0, 0)
# "Now" of the recovery routine; its look-back lands on the cut-off.
RECOVERY_NOW = _dt.datetime(2024, 2, 15, 3, 0, 0)


def first_load(runs: DataFrame) -> int:
    return int(runs.agg(F.min(LOAD_ID)).first()[0])


def schedule_star(spark: SparkSession, data_dir: str, root: str | None = None, lines: DataFrame | None = None) -> Star:
    """Replay every scheduled load into a fresh star and return it; ``lines`` are the checked export lines, if at hand."""
    runs = load_runs(spark, data_dir)
    return replay_schedule(
        spark, root or scratch_path(spark, "schedule-star"), schedule_batches(spark, data_dir, lines), first_load(runs)
    )


def schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each scheduled load adds to each star table, zeros included."""
    star = schedule_star(spark, data_dir)
    return rows_added(star, load_runs(spark, data_dir))


def schedule_fact_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final fact with the load that inserted each row."""
    star = schedule_star(spark, data_dir)
    return star.read(FACT_NAME, stamps=True).select(*FACT_COLUMNS, LOAD_ID)


def schedule_dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final brand dimension with the load that added each brand."""
    star = schedule_star(spark, data_dir)
    return star.read(BRAND.name, stamps=True).select(*BRAND.columns, LOAD_ID)


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension as it stood at the history cut-off."""
    star = schedule_star(spark, data_dir)
    return as_of(star, USER.name, ts=HISTORY_CUTOFF).select(*USER.columns)


def table_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand dimension restored to the cut-off and made current."""
    star = schedule_star(spark, data_dir)
    return restore(star, BRAND.name, ts=HISTORY_CUTOFF).select(*BRAND.columns, LOAD_ID)


def dimension_time_travel_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension restored to two hours before "now", numbered per product id."""
    star = schedule_star(spark, data_dir)
    restored = restore(star, "dim_product", ts=lookback_instant(RECOVERY_NOW))
    return rank_duplicates(restored, ["product_id"])


def star_consistent_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six tables restored to the one cut-off; their row counts."""
    star = restore_star(schedule_star(spark, data_dir), ts=HISTORY_CUTOFF)
    return table_counts(star.tables())


def restore_then_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the loads after the cut-off, run them again, and report what each re-run load adds."""
    runs = load_runs(spark, data_dir)
    star = restore_star(schedule_star(spark, data_dir), ts=HISTORY_CUTOFF)
    later = schedule_batches(spark, data_dir).where(F.col(LOADED_AT) > F.lit(HISTORY_CUTOFF))
    apply_loads(spark, star.root, schedule_batches_with_backfill(later, first_load(runs)))
    rerun = runs.where(F.col("run_at") > F.lit(HISTORY_CUTOFF)).select(LOAD_ID)
    return rows_added(star, rerun)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled load: rows landed, resolved, dropped and inserted into the fact.

    A landed row resolves exactly when its lookup fields are all present: each
    present key is in its dimension from the first load that holds it.
    """
    runs = load_runs(spark, data_dir)
    first = first_load(runs)
    # Checking the export lines is dear, so the batches are kept for both the loads and the counts.
    batches = stored(schedule_batches_with_backfill(schedule_batches(spark, data_dir), first), "batches")
    star = replay_schedule(spark, scratch_path(spark, "schedule-star"), batches, first)
    per_load = batches.groupBy(LOAD_ID).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(all_present(LOOKUP_FIELDS), F.lit(1))).alias("resolved_rows"),
    )
    inserted = star.stored(FACT_NAME).groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("inserted_rows"))
    out = runs.select(LOAD_ID).join(per_load, LOAD_ID, "left").join(inserted, LOAD_ID, "left")
    return out.select(
        LOAD_ID,
        z("batch_rows").alias("batch_rows"),
        z("resolved_rows").alias("resolved_rows"),
        (z("batch_rows") - z("resolved_rows")).alias("dropped_rows"),
        z("inserted_rows").alias("inserted_rows"),
    )


def z(name: str):
    """A count column with 0 for loads that have no rows."""
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def key_integrity(star: Star) -> DataFrame:
    """Fact keys with no row in their dimension, and how many fact rows carry each.

    Fact keys are counted first (a partial aggregation per task), so only one
    row per distinct key reaches the anti join.
    """
    fact = star.read(FACT_NAME)
    parts = []
    for spec in (EVENT, BRAND, USER):
        k = spec.key_col
        counts = fact.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("n_rows"))
        missing = counts.join(star.read(spec.name).select(k), k, "left_anti")
        parts.append(missing.select(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable fact keys after the whole schedule (none for a correct star)."""
    return key_integrity(schedule_star(spark, data_dir))


def key_report(star: Star) -> DataFrame:
    """Per dimension: rows, distinct natural keys (NULL as one value), rows with a NULL key."""
    parts = []
    for spec in DIMENSIONS:
        dim = star.read(spec.name)
        parts.append(
            dim.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.struct(*spec.keys)).alias("n_keys"),
                F.count(F.when(~all_present(spec.keys), F.lit(1))).alias("null_key_rows"),
            ).select(F.lit(spec.name).alias("table_name"), "n_rows", "n_keys", "null_key_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key report of the schedule's final dimensions."""
    return key_report(schedule_star(spark, data_dir))


def late_events(star: Star, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load: rows landed, rows older than the previous run, and event pairs those late rows add.

    A file may carry events hours to weeks old; this shows how much of each
    load is late and how often a late event still creates a new event-dimension
    row.  The run table is joined on ``load_id``; it has one row per run.
    """
    windows = run_windows(runs).select(LOAD_ID, "prev_run_at")
    late = F.col("prev_run_at").isNotNull() & (F.col("event_time") <= F.col("prev_run_at"))
    per_load = batches.join(windows, LOAD_ID).groupBy(LOAD_ID).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )
    pairs = star.stored(EVENT.name).join(windows, LOAD_ID).where(late).groupBy(LOAD_ID).agg(
        F.count(F.lit(1)).alias("late_pairs_added")
    )
    out = runs.select(LOAD_ID).join(per_load, LOAD_ID, "left").join(pairs, LOAD_ID, "left")
    return out.select(
        LOAD_ID,
        z("batch_rows").alias("batch_rows"),
        z("late_rows").alias("late_rows"),
        z("late_pairs_added").alias("late_pairs_added"),
    )


def late_events_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late events per scheduled load and the event pairs they add to the star."""
    runs = load_runs(spark, data_dir)
    batches = stored(schedule_batches(spark, data_dir), "batches")
    return late_events(replay_schedule(spark, scratch_path(spark, "schedule-star"), batches, first_load(runs)), batches, runs)
