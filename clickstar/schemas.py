"""Schemas of the raw events, the landing table and the star tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw event files: the shop's export columns, in file order.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Raw files are read as text, so that no value is lost before it is checked.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Landing: the raw columns without category_code, bound by position.
LANDING_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "brand",
    "price",
    "user_id",
    "user_session",
)

LANDING_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in LANDING_COLUMNS])

# The landing table's declared id types: number(20,0) and number (38,0).
LANDING_DECIMAL_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.DecimalType(20, 0)),
        T.StructField("category_id", T.DecimalType(38, 0)),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.DecimalType(38, 0)),
        T.StructField("user_session", T.StringType()),
    ]
)

# The stage is read as text; types are bound afterwards.
STAGE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDING_COLUMNS])

# Declared text limits of the landing table: varchar(50) and varchar(20).
TEXT_LIMITS = {"event_type": 50, "brand": 20}

# Text the stage reads as NULL.
NULL_TOKENS = ("NULL", "null")

# Brand given to events that arrive without one.
DEFAULT_BRAND = "other"

# Stamps carried by every stored star row.
LOAD_ID = "load_id"
LOADED_AT = "loaded_at"
STAMP_FIELDS = [
    T.StructField(LOADED_AT, T.TimestampNTZType()),
    T.StructField(LOAD_ID, T.LongType()),
]


@dataclass(frozen=True)
class Dimension:
    """A dimension: its natural key, optional surrogate key and stored columns."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    key_col: str | None = None


EVENT = Dimension(
    "dim_event",
    ("event_type", "event_time"),
    ("event_id", "event_type", "event_time", "year", "month", "day", "day_of_week"),
    "event_id",
)
PRODUCT = Dimension("dim_product", ("product_id",), ("product_id",))
CATEGORY = Dimension("dim_category", ("category_id",), ("category_id",))
BRAND = Dimension("dim_brand", ("brand",), ("brand_id", "brand"), "brand_id")
USER = Dimension("dim_user", ("user_id", "user_session"), ("user_sk", "user_id", "user_session"), "user_sk")

DIMENSIONS = (EVENT, PRODUCT, CATEGORY, BRAND, USER)

FACT_NAME = "fact_price"
# Monday of the week of a fact's event. Facts lie by it, so that a merge reads only weeks that its batch has events of.
EVENT_WEEK = "event_week"
FACT_COLUMNS = ("event_id", "product_id", "category_id", "brand_id", "user_sk", "price")

# What a stored row carries besides its table's own columns.
STAMPS = (LOADED_AT, EVENT_WEEK, LOAD_ID)

# Every star table, dimensions first: the order in which a load writes them.
STAR_TABLES = tuple(d.name for d in DIMENSIONS) + (FACT_NAME,)

_TYPES = {
    "event_id": T.LongType(),
    "event_type": T.StringType(),
    "event_time": T.TimestampNTZType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
    "day_of_week": T.IntegerType(),
    "product_id": T.LongType(),
    "category_id": T.LongType(),
    "brand_id": T.LongType(),
    "brand": T.StringType(),
    "user_sk": T.LongType(),
    "user_id": T.LongType(),
    "user_session": T.StringType(),
    "price": T.DoubleType(),
}


def table_columns(name: str) -> tuple[str, ...]:
    """Columns of a star table, without its load stamps."""
    if name == FACT_NAME:
        return FACT_COLUMNS
    return next(d.columns for d in DIMENSIONS if d.name == name)


def table_schema(name: str, stamped: bool = False) -> T.StructType:
    """Spark schema of a star table; ``stamped`` adds loaded_at and load_id, and the fact's event week."""
    fields = [T.StructField(c, _TYPES[c]) for c in table_columns(name)]
    if stamped and name == FACT_NAME:
        fields.append(T.StructField(EVENT_WEEK, T.DateType()))
    return T.StructType(fields + (STAMP_FIELDS if stamped else []))


def partition_columns(name: str) -> tuple[str, ...]:
    """The columns that a stored star table is partitioned by."""
    return (LOAD_ID, EVENT_WEEK) if name == FACT_NAME else (LOAD_ID,)


def dimension(name: str) -> Dimension:
    return next(d for d in DIMENSIONS if d.name == name)
