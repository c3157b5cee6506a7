"""Jobs over landing rows: cleaning, calendar parts, previews and dimensions.

Each job takes a Spark session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.dates import date_parts as _date_parts
from clickstar.functions.dates import day_of_week as _day_of_week
from clickstar.functions.dates import lookback
from clickstar.functions.text import all_present
from clickstar.jobs.common import event_batches, landing, load_runs, shop_events
from clickstar.operators import cleaning
from clickstar.operators.dimensions import build_dimension
from clickstar.operators.fact import LOOKUP_FIELDS, build_fact, drop_reason, lookup, lookup_hot
from clickstar.operators.windows import preview, rank_duplicates
from clickstar.schemas import BRAND, CATEGORY, DIMENSIONS, EVENT, LANDING_COLUMNS, LOAD_ID, PRODUCT, USER

# Look-back of the recovery routine, in minutes.
RECOVERY_LOOKBACK_MINUTES = 120


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events to the eight landing columns, category code dropped, missing brands 'other'."""
    return cleaning.clean_events(shop_events(spark, data_dir))


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without category_code; the absent category_label is ignored."""
    return cleaning.drop_columns(shop_events(spark, data_dir), ["category_code", "category_label"])


def fill_null_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing brand set to 'other' and nothing else changed."""
    return cleaning.fill_null(shop_events(spark, data_dir), "brand", "other")


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events as the load reads them back from the stage."""
    return landing(spark, data_dir)


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the id of the scheduled load that picks up their file."""
    return event_batches(spark, data_dir).select(*LANDING_COLUMNS, LOAD_ID)


def _instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir).select("event_time").distinct()


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of every distinct event instant."""
    return _instants(spark, data_dir).select("event_time", *_date_parts("event_time"))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Sunday 0) of every distinct event instant."""
    return _instants(spark, data_dir).select("event_time", _day_of_week("event_time"))


def timestamp_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's instant minus the recovery look-back."""
    runs = load_runs(spark, data_dir)
    return runs.select(
        LOAD_ID, "run_at", lookback(RECOVERY_LOOKBACK_MINUTES, "run_at").cast("timestamp_ntz").alias("lookback_at")
    )


def lookback_instant(now: _dt.datetime, minutes: int = RECOVERY_LOOKBACK_MINUTES) -> _dt.datetime:
    """Driver-side twin of ``lookback`` for a fixed ``now``."""
    return now - _dt.timedelta(minutes=minutes)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten landing rows in full sort order."""
    return preview(landing(spark, data_dir), 10, order_by=list(LANDING_COLUMNS))


def duplicate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows numbered per product id."""
    return rank_duplicates(landing(spark, data_dir), ["product_id"])


def dim_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(landing(spark, data_dir), EVENT)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(landing(spark, data_dir), PRODUCT)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(landing(spark, data_dir), CATEGORY)


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(landing(spark, data_dir), BRAND)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(landing(spark, data_dir), USER)


def lookup_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landing(spark, data_dir)
    return lookup_hot(rows, build_dimension(rows, BRAND), BRAND.keys, BRAND.key_col)


def lookup_event(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landing(spark, data_dir)
    return lookup(rows, build_dimension(rows, EVENT), EVENT.keys, EVENT.key_col)


def lookup_user(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landing(spark, data_dir)
    return lookup(rows, build_dimension(rows, USER), USER.keys, USER.key_col)


def _keyed_dims(rows: DataFrame) -> dict[str, DataFrame]:
    return {spec.name: build_dimension(rows, spec) for spec in (EVENT, BRAND, USER)}


def fact_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows resolved to event, brand and user keys."""
    rows = landing(spark, data_dir)
    return build_fact(rows, _keyed_dims(rows))


def dropped_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows the fact build drops, each with the first missing lookup field.

    The dimensions are built from the same rows, so a row is dropped exactly when
    one of its lookup fields is NULL; no join is needed to find them.
    """
    rows = landing(spark, data_dir)
    return rows.where(~all_present(LOOKUP_FIELDS)).select(*LANDING_COLUMNS, drop_reason().alias("reason"))


def dimension_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct present natural keys per dimension, straight from landing.

    One pass with HyperLogLog++ sketches (1% relative standard deviation);
    keys holding a NULL are not counted.
    """
    rows = landing(spark, data_dir)
    aggs = []
    for spec in DIMENSIONS:
        key = F.struct(*spec.keys) if len(spec.keys) > 1 else F.col(spec.keys[0])
        present = F.when(all_present(spec.keys), key)
        aggs.append(F.approx_count_distinct(present, rsd=0.01).cast("double").alias(spec.name))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{s.name}', `{s.name}`" for s in DIMENSIONS)
    return wide.selectExpr(f"stack({len(DIMENSIONS)}, {stack}) as (table_name, est_keys)")
