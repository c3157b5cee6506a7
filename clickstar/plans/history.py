"""Reading and restoring earlier states of the star.

The star is insert-only and every row carries the load that wrote it, so the
state at an instant is the rows of the loads that the load log has at or before it,
and the state after load ``k`` is ``load_id <= k``. Both are partition filters.  A restore
copies that state to a new folder first, then makes it the table, then drops
the copy; until the copy is complete the original is untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.plans.star import LOG_NAME, Star
from clickstar.schemas import LOAD_ID, LOADED_AT, STAMPS, STAR_TABLES, partition_columns
from clickstar.sources.tables import replace_table


def as_of(star: Star, name: str, ts=None, load_id: int | None = None, stamps: bool = False) -> DataFrame:
    """Table ``name`` as it stood at instant ``ts`` or after load ``load_id``. A load that never finished is in no past state."""
    df = star.stored(name)
    if ts is not None:
        before = star.loaded().where(F.col(LOADED_AT) <= F.lit(ts).cast("timestamp_ntz"))
        df = df.where(F.col(LOAD_ID).isin([r[0] for r in before.select(LOAD_ID).distinct().collect()]))
    if load_id is not None:
        df = df.where(F.col(LOAD_ID) <= load_id)
    return df if stamps else df.drop(*STAMPS)


def restore(star: Star, name: str, ts=None, load_id: int | None = None) -> DataFrame:
    """Make the state of table ``name`` at ``ts`` (or after ``load_id``) its current state.

    Returns the current table read back, stamps included.  Later loads then
    merge onto the restored rows, and their new keys continue above the
    restored maximum.
    """
    past = as_of(star, name, ts, load_id, stamps=True)
    replace_table(past, star.path(name), partition_columns(name))
    return star.stored(name)


def restore_star(star: Star, ts=None, load_id: int | None = None, tables: Iterable[str] = STAR_TABLES) -> Star:
    """Restore every star table, and the load log, to one cut-off so keys stay consistent."""
    for name in list(tables) + [LOG_NAME]:
        restore(star, name, ts, load_id)
    return star
