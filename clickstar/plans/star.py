"""Loading landed batches into the star: first build, incremental loads, replay.

Layout under a star root: one Parquet folder per table (``dim_event`` ...
``fact_price``) partitioned by ``load_id``, plus ``_loads``, the log of finished
loads.  Load ``n`` merges against the rows of loads before ``n`` and overwrites
only partition ``n`` of each table, dimensions first and the fact last, then
logs itself.  ``_batches`` numbers the batches that come without a load id.  Facts
also lie by the week of their event: a load compares its rows only with facts of
the weeks that it holds events of.  Running a load again with the same id and batch therefore leaves
every table unchanged, and a load that stopped half-way is repaired by running
it again.

``apply_loads`` handles any number of consecutive loads in one pass: each load
inserts exactly what it would insert if the loads ran one after another (see
``clickstar.operators.dimensions``), so replaying a long schedule costs a few
shuffles instead of one round of jobs per load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators.cleaning import backfill_brand
from clickstar.operators.dimensions import dimension_additions
from clickstar.operators.fact import build_fact, fact_additions
from clickstar.schemas import (
    DIMENSIONS,
    EVENT_WEEK,
    FACT_COLUMNS,
    FACT_NAME,
    LANDING_COLUMNS,
    LOAD_ID,
    LOADED_AT,
    STAMPS,
    STAR_TABLES,
    partition_columns,
    table_schema,
)
from clickstar.session import setting, stored
from clickstar.sources.tables import append_load, clear_loads, read_table

LOG_NAME = "_loads"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_rows", T.LongType()),
        T.StructField(LOADED_AT, T.TimestampNTZType()),
        T.StructField(LOAD_ID, T.LongType()),
    ]
)


BATCHES_NAME = "_batches"
BATCHES_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), *LOG_SCHEMA.fields[1:]])
_SCHEMAS = {LOG_NAME: LOG_SCHEMA, BATCHES_NAME: BATCHES_SCHEMA}


class Star:
    """The star tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str) -> DataFrame:
        """All stored rows of a table, stamps included."""
        return read_table(self.spark, self.path(name), _SCHEMAS.get(name) or table_schema(name, stamped=True))

    def append(self, name: str, rows: DataFrame) -> None:
        """Write stamped rows of a star table, replacing the partitions that they belong to."""
        append_load(rows, self.path(name), partition_by=partition_columns(name))

    def read(self, name: str, before: int | None = None, upto: int | None = None, stamps: bool = False) -> DataFrame:
        """A table restricted to loads ``< before`` and/or ``<= upto``; the filter prunes partitions."""
        df = self.stored(name)
        if before is not None:
            df = df.where(F.col(LOAD_ID) < before)
        if upto is not None:
            df = df.where(F.col(LOAD_ID) <= upto)
        return df if stamps else df.drop(*STAMPS)

    def tables(self, upto: int | None = None) -> dict[str, DataFrame]:
        return {name: self.read(name, upto=upto) for name in STAR_TABLES}

    def loaded(self) -> DataFrame:
        """The log of finished loads: load_id, loaded_at, batch_rows."""
        return self.stored(LOG_NAME)

    def number_batch(self, batch: str) -> tuple[int, _dt.datetime]:
        """The load id and time of a batch that came without them: those it got before, else the next id that no load has."""
        known = self.stored(BATCHES_NAME)
        found = known.where(F.col("batch") == batch).select(LOAD_ID, LOADED_AT).first()
        if found is None:
            found = self.loaded().select(LOAD_ID).union(known.select(LOAD_ID)).agg(F.coalesce(F.max(LOAD_ID), F.lit(0)) + 1).first()[0], _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
            append_load(self.spark.createDataFrame([(batch,)], "batch string"), self.path(BATCHES_NAME), *found)
        return found[0], found[1]


def _stamp_map(loads: list[tuple[int, _dt.datetime, int]]):
    pairs = []
    for load_id, loaded_at, _ in loads:
        pairs += [F.lit(load_id).cast("long"), F.lit(loaded_at).cast("timestamp_ntz")]
    return F.create_map(*pairs)


def apply_loads(
    spark: SparkSession,
    root: str,
    batches: DataFrame,
    null_safe: bool = False,
) -> list[int]:
    """Merge landed rows of one or more loads into the star at ``root``.

    ``batches`` holds the eight landing columns plus ``load_id`` and
    ``loaded_at``.  Returns the load ids applied, in order.  An empty batch
    applies nothing and raises no error.
    """
    star = Star(spark, root)
    batch = stored(batches.select(*LANDING_COLUMNS, LOAD_ID, LOADED_AT), "batch")
    loads = [
        (int(r[0]), r[1], int(r[2]))
        for r in batch.groupBy(LOAD_ID).agg(F.first(LOADED_AT), F.count(F.lit(1))).orderBy(LOAD_ID).collect()
    ]
    if not loads:
        return []
    first, last = loads[0][0], loads[-1][0]
    ids, stamps = [n for n, _, _ in loads], _stamp_map(loads)

    def merge_dimension(spec) -> None:
        existing = star.read(spec.name, before=first)
        added = dimension_additions(existing, batch, spec, null_safe)
        clear_loads(existing, star.path(spec.name), ids)
        append_load(added.withColumn(LOADED_AT, stamps[F.col(LOAD_ID)]), star.path(spec.name))

    # The five dimension merges are independent: they run as concurrent Spark
    # jobs, and the fact starts only once all of them are written.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        for done in [pool.submit(merge_dimension, spec) for spec in DIMENSIONS]:
            done.result()

    dims = {spec.name: star.read(spec.name, upto=last) for spec in DIMENSIONS}
    with_week = batch.withColumn(EVENT_WEEK, F.trunc(F.to_date("event_time"), "week"))
    weeks = [r[0] for r in with_week.select(EVENT_WEEK).distinct().collect() if r[0] is not None]
    resolved = build_fact(with_week, dims, extra=[EVENT_WEEK, LOAD_ID])
    # Equal facts have one event, so facts of other weeks match nothing and are not read.
    existing = star.read(FACT_NAME, before=first, stamps=True).where(F.col(EVENT_WEEK).isin(weeks))
    added = fact_additions(existing, resolved, null_safe, multi_load=len(loads) > 1)
    fact_out = added.withColumn(LOADED_AT, stamps[F.col(LOAD_ID)]).hint("rebalance", LOAD_ID, EVENT_WEEK)
    clear_loads(star.stored(FACT_NAME), star.path(FACT_NAME), ids, partition_columns(FACT_NAME))
    # Where the keys of a dimension that one task needs fit into memory, its rows find theirs without sorting both.
    with setting(batches.sparkSession, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"):
        star.append(FACT_NAME, fact_out)

    log = spark.createDataFrame([(rows, at, n) for n, at, rows in loads], LOG_SCHEMA)
    append_load(log, star.path(LOG_NAME), columns=["batch_rows"])
    return ids


def _with_stamps(landing: DataFrame, load_id: int, loaded_at) -> DataFrame:
    return landing.select(
        *LANDING_COLUMNS,
        F.lit(load_id).cast("long").alias(LOAD_ID),
        F.lit(loaded_at).cast("timestamp_ntz").alias(LOADED_AT),
    )


def bootstrap_star(spark: SparkSession, root: str, landing: DataFrame, loaded_at, load_id: int = 1) -> Star:
    """First build: backfill missing brands, then build five dimensions and the fact."""
    apply_loads(spark, root, _with_stamps(backfill_brand(landing), load_id, loaded_at))
    return Star(spark, root)


def load_star(
    spark: SparkSession, root: str, landing: DataFrame, load_id: int, loaded_at, null_safe: bool = False
) -> Star:
    """One incremental load of a landed batch: five dimension merges, then the fact merge."""
    apply_loads(spark, root, _with_stamps(landing, load_id, loaded_at), null_safe)
    return Star(spark, root)


def schedule_batches_with_backfill(batches: DataFrame, bootstrap_load: int) -> DataFrame:
    """Apply the first build's brand backfill to the rows of the bootstrap load only."""
    is_first = F.col(LOAD_ID) == F.lit(bootstrap_load)
    return batches.withColumn("brand", F.when(is_first, F.coalesce("brand", F.lit("other"))).otherwise(F.col("brand")))


def replay_schedule(
    spark: SparkSession,
    root: str,
    batches: DataFrame,
    bootstrap_load: int = 1,
    null_safe: bool = False,
    one_load_at_a_time: bool = False,
) -> Star:
    """Replay a load schedule: the bootstrap load builds the star, each later load merges onto it.

    ``batches`` carries ``load_id`` and ``loaded_at``.  By default all loads are
    applied in one set-based pass; ``one_load_at_a_time`` runs them in
    ``load_id`` order as separate loads, which gives the same tables.
    """
    prepared = schedule_batches_with_backfill(batches, bootstrap_load)
    if not one_load_at_a_time:
        apply_loads(spark, root, prepared, null_safe)
        return Star(spark, root)
    ids = [int(r[0]) for r in prepared.select(LOAD_ID).distinct().orderBy(LOAD_ID).collect()]
    for n in ids:
        apply_loads(spark, root, prepared.where(F.col(LOAD_ID) == n), null_safe)
    return Star(spark, root)


def rows_added(star: Star, load_ids: DataFrame, tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """load_id, table_name, rows_added for every given load and table, zeros included."""
    names = list(tables)
    counts = None
    for name in names:
        c = (
            star.stored(name)
            .groupBy(LOAD_ID)
            .agg(F.count(F.lit(1)).alias("rows_added"))
            .withColumn("table_name", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    grid = load_ids.select(F.col(LOAD_ID).cast("long"), F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    return grid.join(counts, [LOAD_ID, "table_name"], "left").select(
        LOAD_ID, "table_name", F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, n_rows for each table, repeats counted; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
