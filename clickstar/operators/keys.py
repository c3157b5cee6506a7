"""Consecutive surrogate keys in natural-key order, computed in parallel.

A global ``row_number()`` would pull every row into one task.  Instead the rows
are range-partitioned and sorted on the ordering columns, each row records its
partition and its position inside it, and that tagged result is materialised
once (sampled range bounds may differ between evaluations).  The row count of
each partition then gives its offset; the offsets table has one row per
partition, so broadcasting it is safe at any data size.  Without a given number
there are as many partitions as the rows fill, so a small load writes few files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.session import stored

_PART = "__part"
_POS = "__pos"
_OFF = "__off"


def _order_col(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def assign_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1, 2, ... in ``order_by`` order, NULLs first.

    The ordering should be unique; ties get distinct keys in no fixed order.
    Text orders by UTF-8 bytes.  The result does not depend on how ``df`` is
    partitioned.
    """
    order = [_order_col(c) for c in order_by]
    cols = df.columns
    ranged = df.repartitionByRange(*([num_partitions] if num_partitions else []), *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    tagged = ranged.select(
        *cols,
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS),
    )
    tagged = stored(tagged, "keys")
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    return tagged.join(F.broadcast(offsets), _PART).select(
        *cols, (F.lit(start) + F.col(_OFF) + F.col(_POS) + 1).cast("long").alias(key_col)
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key already used, 0 for an empty table."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
