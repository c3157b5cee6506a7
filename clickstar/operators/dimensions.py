"""Building dimensions from landing rows and merging new batches into them.

One pair of functions serves all five dimensions, driven by their
``Dimension`` spec.  Merges work on any number of loads at once: a batch
DataFrame carries a ``load_id`` column and the result is exactly what applying
those loads one after another, in ``load_id`` order, would insert.

* A key with no NULL is inserted by the first load that holds it, unless the
  existing dimension already has it.
* With plain equality a key holding a NULL never matches, so every load that
  holds it inserts it again (once per load: each load's keys are distinct).
* With NULL-safe matching such a key behaves like any other.
* New surrogate keys continue from the largest existing key, ranked by load,
  then by natural key with NULLs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.dates import date_parts, day_of_week
from clickstar.functions.text import all_present
from clickstar.operators.keys import assign_keys, max_key
from clickstar.operators.merge import new_rows
from clickstar.schemas import EVENT, LOAD_ID, Dimension


def _derive(df: DataFrame, spec: Dimension) -> DataFrame:
    if spec is EVENT or spec.name == EVENT.name:
        return df.select("*", *date_parts("event_time"), day_of_week("event_time"))
    return df


def _finish(rows: DataFrame, spec: Dimension, start: int, extra: tuple[str, ...]) -> DataFrame:
    rows = _derive(rows, spec)
    if spec.key_col is not None:
        order = [c for c in (LOAD_ID,) if c in extra] + list(spec.keys)
        rows = assign_keys(rows, order, spec.key_col, start=start)
    return rows.select(*spec.columns, *extra)


def build_dimension(landing: DataFrame, spec: Dimension) -> DataFrame:
    """One row per distinct natural key of ``landing`` (NULLs grouped as one), keyed 1..n."""
    return _finish(landing.select(*spec.keys).distinct(), spec, 0, ())


def dimension_additions(
    existing: DataFrame, batches: DataFrame, spec: Dimension, null_safe: bool = False
) -> DataFrame:
    """Rows that loading ``batches`` (with ``load_id``) adds to ``existing``.

    Returns the dimension's columns plus ``load_id``, the load that inserts the row.
    """
    keys = list(spec.keys)
    present = all_present(keys)
    if null_safe:
        firsts = batches.groupBy(*keys).agg(F.min(LOAD_ID).alias(LOAD_ID))
        added = new_rows(firsts, existing, keys, null_safe=True)
    else:
        # A key holding a NULL is a key of its own in each load, and equals none of the existing ones.
        own = F.when(~present, F.col(LOAD_ID)).alias("__own")
        firsts = batches.groupBy(*keys, own).agg(F.min(LOAD_ID).alias(LOAD_ID)).drop("__own")
        added = new_rows(firsts, existing.where(present), keys)
    start = max_key(existing, spec.key_col) if spec.key_col else 0
    return _finish(added, spec, start, (LOAD_ID,))


def merge_dimension(dim: DataFrame, landing: DataFrame, spec: Dimension, null_safe: bool = False) -> DataFrame:
    """The dimension after merging one landed batch: old rows unchanged, new rows appended."""
    batch = landing.select(*spec.keys).withColumn(LOAD_ID, F.lit(1).cast("long"))
    added = dimension_additions(dim, batch, spec, null_safe).drop(LOAD_ID)
    return dim.select(*spec.columns).unionByName(added)
