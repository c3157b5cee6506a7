"""Insert-only merges expressed as anti joins.

``WHEN NOT MATCHED THEN INSERT`` keeps every target row and adds the source rows
that match none of them.  With plain ``=`` a NULL key never matches, so such
source rows are always added; with NULL-safe matching two NULLs are equal.
Repeated source rows are all kept -- this is not a set difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickstar.functions.text import keys_equal


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Source rows with no target row equal on ``keys``; repeats and NULL keys kept."""
    t = target.select(*keys).alias("t")
    s = source.alias("s")
    cond = keys_equal(s, t, keys, null_safe)
    return s.join(t, cond, "left_anti").select(*[s[c] for c in source.columns])


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Every target row plus the source rows that match none of them."""
    return target.unionByName(new_rows(source.select(*target.columns), target, keys, null_safe))
