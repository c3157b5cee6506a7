"""Export lines are parsed once, however many results need them."""

import datetime as dt

import pytest
from clickstar.jobs.schedule import late_events_by_load
from clickstar.sources import exports

DAY = dt.datetime(2024, 1, 2)
HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
LINES = {2: [HEADER, "2024-01-01 10:00:00,purchase,1,10,a.b,x,2.5,7,s"], 3: [HEADER, "2024-01-01 11:00:00,view,2,10,a.b,x,1,7,s", "bad"]}


@pytest.fixture
def folder(spark, tmp_path):
    """A small inbox made up for the test: one event file, a good export file and one with a bad line."""
    event = "event_time timestamp_ntz, event_type string, product_id long, category_id long, category_code string, brand string, price double, user_id long, user_session string, file_id long"
    tables = {
        "shop_events": ([(DAY - dt.timedelta(hours=9), "purchase", 1, 11, "a.c", "x", 1.0, 8, "t", 1)], event),
        "csv_lines": ([(f, i, line) for f, own in LINES.items() for i, line in enumerate(own, 1)], "file_id long, line_no int, line string"),
        "inbox_files": ([(f, f"raw_data/{f}.csv", DAY - dt.timedelta(hours=1), 9) for f in (1, 2, 3)], "file_id long, path string, arrived_at timestamp_ntz, size_bytes long"),
        "load_runs": ([(1, DAY, "scheduled")], "load_id long, run_at timestamp_ntz, trigger string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (late_events_by_load, [(1, 2, 0, 0)]),
    ],
)
def test_jobs_check_the_export_lines_once(spark, folder, monkeypatch, job, expected):
    check, calls = exports.check_files, []
    monkeypatch.setattr(exports, "check_files", lambda *args: calls.append(args) or check(*args))
    rows = [tuple(r) for r in job(spark, folder).collect()]
    assert len(calls) == 1
    assert sorted(rows, key=str) == sorted(expected, key=str) if expected else len(rows) == 1


def test_landed_rows_need_no_second_parse(spark):
    lines = spark.createDataFrame([(f, i, line) for f, own in LINES.items() for i, line in enumerate(own, 1)], "file_id long, line_no int, line string")
    rows, verdicts = exports.ingest_files(exports.check_files(lines, exports.header_by_line_no()))
    assert all("from_csv" not in df._jdf.queryExecution().toString().lower() and "csvtostructs" not in df._jdf.queryExecution().toString().lower() for df in (rows, verdicts))
    assert [r.product_id for r in rows.collect()] == [1]
    assert {r.file_id: (r.rejected_lines, r.first_reason, r.loaded) for r in verdicts.collect()} == {2: (0, None, True), 3: (1, "field_count", False)}
