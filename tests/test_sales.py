"""Sales reports and recovered export files over small stars. All events are made up for the tests."""

import datetime as dt

import pytest
from clickstar.plans.recovery import load_skipped_exports
from clickstar.plans.star import bootstrap_star
from clickstar.schemas import FACT_NAME, LANDING_SCHEMA, STAR_TABLES
from clickstar.sources.exports import check_files, header_by_line_no

AT = dt.datetime(2024, 1, 31, 23)
HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def event(hours, kind, product=1, category=10, brand="x", price=1.0, user=7, session="s"):
    return AT + dt.timedelta(hours=hours), kind, product, category, brand, price, user, session


@pytest.fixture
def star_of(spark, tmp_path):
    return lambda rows: bootstrap_star(spark, str(tmp_path / "star"), spark.createDataFrame(rows, LANDING_SCHEMA), AT)


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_good_lines_of_skipped_files_load_once(spark, star_of, tmp_path):
    star = star_of([event(0, "view")])
    lines = {1: [HEADER, "2024-01-31 23:00:00,view,1,10,,x,1,7,s", "bad", "2024-01-31 23:00:00,view,2,10,,,1,7,s", "2024-01-31 23:00:00,view,2,,,x,1,7,s"], 2: [HEADER, "2024-01-31 23:00:00,view,3,10,,x,1,7,s"], 3: [HEADER]}
    checked = check_files(spark.createDataFrame([(f, i, t) for f, own in lines.items() for i, t in enumerate(own, 1)], "file_id long, line_no int, line string"), header_by_line_no())
    counts = []
    for _ in range(2):
        load_skipped_exports(star, checked, 2, AT, str(tmp_path / "rejects"))
        assert [tuple(r)[:4] for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [(1, 3, "field_count", "bad")]
        counts.append([star.stored(name).count() for name in STAR_TABLES])
    assert counts[0] == counts[1]
    assert sorted((r.product_id, r.category_id or 0, r.load_id) for r in star.stored(FACT_NAME).collect()) == [(1, 10, 1), (2, 0, 2), (2, 10, 2)]
