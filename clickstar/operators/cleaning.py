"""Row-wise cleaning of raw events into landing rows.

All of these are narrow projections: no shuffle, valid on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.text import null_tokens_to_null
from clickstar.schemas import DEFAULT_BRAND, LANDING_COLUMNS, NULL_TOKENS

# Text columns of landing that the stage reads back through its NULL tokens.
STAGED_TEXT_COLUMNS = ("event_type", "brand", "user_session")


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; a name that is absent is ignored."""
    return df.drop(*cols)


def fill_null(df: DataFrame, col: str, value) -> DataFrame:
    """Replace NULL in ``col`` with ``value``; present values, empty ones included, stay."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull(), F.lit(value)).otherwise(c))


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw event rows to the eight landing columns, every row kept.

    ``category_code`` is dropped and a missing brand becomes ``'other'``.
    Any other column the input carries (such as a file id) is left out.
    """
    filled = fill_null(drop_columns(raw, ["category_code"]), "brand", DEFAULT_BRAND)
    return filled.select(*LANDING_COLUMNS)


def apply_null_tokens(
    df: DataFrame, cols: Iterable[str] = STAGED_TEXT_COLUMNS, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Turn text that is exactly a NULL token into NULL, as the stage reads it."""
    tokens = list(tokens)
    names = set(cols)
    return df.select(
        *[null_tokens_to_null(F.col(c), tokens).alias(c) if c in names else F.col(c) for c in df.columns]
    )


def landing_rows(raw: DataFrame) -> DataFrame:
    """Landing rows as a load sees them: cleaned, staged as text and read back.

    The lossless stage keeps every value except the NULL tokens, so the round
    trip is the cleaning followed by the token rule.
    """
    return apply_null_tokens(clean_events(raw))


def backfill_brand(df: DataFrame, value: str = DEFAULT_BRAND) -> DataFrame:
    """``brand = coalesce(brand, value)``, the first build's repair of landing."""
    return df.withColumn("brand", F.coalesce(F.col("brand"), F.lit(value)))
