"""Export-file checks against a plain-Python reading of the same rules."""

import csv
import datetime as dt
import re

import duckdb
import pytest
from clickstar.sources import exports as export_rules

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?( UTC)?$")


def _fields(line):
    text = line.removeprefix("\ufeff").removesuffix("\r")
    if text == "":
        return None, None
    reader = csv.reader([text], quotechar='"', doublequote=True, strict=False)
    values = next(reader)
    quoted_empty = [False] * len(values)
    pos = 0
    for i, v in enumerate(values):
        raw_len = len(v)
        if text[pos:pos + 2] == '""' and v == "":
            quoted_empty[i] = True
            raw_len = 2
        elif text[pos:pos + 1] == '"':
            raw_len = len(v) + 2 + v.count('"')
        pos += raw_len + 1
    return values, quoted_empty


def _null(v):
    return None if v in ("NULL", "null", "") else v


def _reason(line):
    values, _ = _fields(line)
    if values is None or len(values) != 9:
        return "field_count"
    vals = [_null(v) for v in values]
    for i in (2, 3, 7):
        v = vals[i]
        if v is not None:
            t = v.strip(" ")
            if not INT_RE.match(t) or not (-(2**63) <= int(t) < 2**63):
                return "bad_number"
    if vals[6] is not None and not DEC_RE.match(vals[6].strip(" ")):
        return "bad_number"
    t = vals[0]
    if t is not None:
        ok = bool(TIME_RE.match(t))
        if ok:
            try:
                dt.datetime.fromisoformat(t.removesuffix(" UTC").replace("T", " "))
            except ValueError:
                ok = False
        if not ok:
            return "bad_time"
    if (vals[1] is not None and len(vals[1]) > 50) or (vals[5] is not None and len(vals[5]) > 20):
        return "too_long"
    return None


@pytest.fixture(scope="module")
def lines(sf001):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT file_id, line_no, line FROM read_parquet('{sf001}/csv_lines.parquet')"
    ).fetchall()


def test_brand_as_the_cleaning_sees_it(spark):
    # Made-up export lines: unquoted empty, quoted empty, tokens and text brands.
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    body = [
        '2024-01-01 00:00:00 UTC,view,1,2,,,1.0,3,s',
        '2024-01-01 00:00:00 UTC,view,1,2,,"",1.0,3,s',
        "2024-01-01 00:00:00 UTC,view,1,2,,NULL,1.0,3,s",
        "2024-01-01 00:00:00 UTC,view,1,2,,Null,1.0,3,s",
        '2024-01-01 00:00:00,view,1,2,,"o""lane",1.0,3,s',
    ]
    df = spark.createDataFrame([(7, i + 1, l) for i, l in enumerate([header] + body)], "file_id long, line_no int, line string")
    rows, verdicts = export_rules.ingest_files(export_rules.check_files(df, export_rules.header_by_line_no()))
    assert [r["brand"] for r in rows.orderBy("brand").collect()] == [None, None, "Null", 'o"lane', "other"]
    assert verdicts.first()["loaded"] is True
