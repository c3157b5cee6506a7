"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("shop_events", "inbox_files", "csv_lines", "load_runs")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(tuple(_norm(v) for v in r) for r in a) == Counter(tuple(_norm(v) for v in r) for r in b)


def bag_diff(a: list[tuple], b: list[tuple], n: int = 5):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:n], list((cb - ca).items())[:n]
