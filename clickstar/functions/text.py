"""Text and NULL predicates shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Iterable[str], empty_is_null: bool = False) -> Column:
    """NULL where the text is exactly one of ``tokens`` (case-sensitive)."""
    col = _col(c)
    cond = col.isin(list(tokens))
    if empty_is_null:
        cond = cond | (col == F.lit(""))
    return F.when(cond, F.lit(None)).otherwise(col)


def all_present(cols: Iterable[Column | str]) -> Column:
    """True when none of the columns is NULL."""
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in cols])


def any_null(cols: Iterable[Column | str]) -> Column:
    return ~all_present(cols)


def keys_equal(left, right, keys: Iterable[str], null_safe: bool) -> Column:
    """Join condition over ``keys``: plain ``=`` or NULL-safe ``<=>``."""
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)
