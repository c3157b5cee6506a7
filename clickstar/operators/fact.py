"""Resolving landing rows to dimension keys and merging them into the fact.

Lookups are inner equi-joins with plain ``=``: a row whose brand, event
instant or type, user or session is NULL finds no dimension row and is dropped.
Product, category and price pass through unjoined.  A third of all rows can have
one brand, so rows are not dealt out by brand: the brand dimension is measured, and
broadcast if it is small enough, else joined with the hot brands spread.  The event
and user dimensions grow with the data and are shuffle-joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.text import all_present
from clickstar.operators.merge import new_rows
from clickstar.schemas import BRAND, EVENT, FACT_COLUMNS, LOAD_ID, USER

# Bytes of a dimension that are sent to every task at most.
MOST_BROADCAST = 32 << 20
# Landing fields whose NULL drops a row from the fact, in reporting order.
LOOKUP_FIELDS = ("brand", "event_time", "event_type", "user_id", "user_session")


def lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str], key_col: str) -> DataFrame:
    """Attach ``key_col`` from ``dim`` to each row of ``df`` equal on ``keys``."""
    keys = list(keys)
    right = dim.where(all_present(keys)).select(*keys, key_col)
    return df.join(right, keys, "inner").select(*df.columns, key_col)


def lookup_hot(df: DataFrame, dim: DataFrame, keys: Sequence[str], key_col: str, spread: int = 32) -> DataFrame:
    """As ``lookup``, where single keys may hold a large share of ``df``.

    The text and keys of ``dim`` are measured. Up to ``MOST_BROADCAST`` bytes they are sent to all
    tasks; a larger ``dim`` is repeated ``spread`` times, and the rows of each key are dealt to as many tasks.
    """
    keys = list(keys)
    right = dim.where(all_present(keys)).select(*keys, key_col)
    size = right.agg(F.sum(sum((F.octet_length(F.col(k).cast("string")) for k in keys), F.lit(32)))).first()[0] or 0
    if size <= MOST_BROADCAST:
        return lookup(df, F.broadcast(dim), keys, key_col)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(spread)).cast("int"))
    copies = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return salted.join(copies, [*keys, "__salt"]).select(*df.columns, key_col)


def resolve(landing: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Landing rows with their brand, event and user keys, other columns kept."""
    with_brand = lookup_hot(landing, dims[BRAND.name], BRAND.keys, BRAND.key_col)
    with_user = lookup(with_brand, dims[USER.name], USER.keys, USER.key_col)
    return lookup(with_user, dims[EVENT.name], EVENT.keys, EVENT.key_col)


def build_fact(landing: DataFrame, dims: Mapping[str, DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Fact rows of ``landing``: one per row that resolves, repeats kept."""
    return resolve(landing, dims).select(*FACT_COLUMNS, *extra)


def fact_additions(
    existing: DataFrame, resolved: DataFrame, null_safe: bool = False, multi_load: bool = True
) -> DataFrame:
    """Fact rows that loading ``resolved`` (fact columns plus ``load_id``) inserts.

    A row is inserted when no earlier fact row equals it on all six columns.
    Identical rows of one load are all inserted, and the same row in a later
    load is then skipped.  With plain equality a row holding a NULL never
    matches and is inserted by every load that holds it.  ``multi_load=False``
    promises a single load id and skips the first-load search.
    """
    six = list(FACT_COLUMNS)
    unseen = new_rows(resolved, existing, six, null_safe)
    if not multi_load:
        return unseen
    # Equal rows are few, so one exchange brings each row to its copies.
    first = F.col(LOAD_ID) == F.col("__first")
    kept = first if null_safe else first | ~all_present(six)
    return unseen.withColumn("__first", F.min(LOAD_ID).over(Window.partitionBy(*six))).where(kept).drop("__first")


def merge_fact(
    fact: DataFrame, landing: DataFrame, dims: Mapping[str, DataFrame], null_safe: bool = False
) -> DataFrame:
    """The fact after merging one landed batch against already merged dimensions."""
    source = build_fact(landing, dims)
    return fact.select(*FACT_COLUMNS).unionByName(new_rows(source, fact, list(FACT_COLUMNS), null_safe))


def drop_reason() -> F.Column:
    """The first lookup field that is NULL, or NULL when the row resolves."""
    expr = F.lit(None).cast("string")
    for name in reversed(LOOKUP_FIELDS):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr
