"""Star loads: set-based replay against one load at a time, retries, NULL modes, history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.jobs.common import schedule_batches
from clickstar.operators import fact
from clickstar.operators.cleaning import apply_null_tokens, fill_null
from clickstar.plans.history import as_of, restore, restore_star
from clickstar.plans.star import Star, apply_loads, bootstrap_star, load_star, replay_schedule, table_counts
from clickstar.schemas import DIMENSIONS, FACT_NAME, LANDING_COLUMNS, LANDING_SCHEMA, LOAD_ID, LOADED_AT, STAR_TABLES
from clickstar.session import scratch_path
from helpers import same_bag, spark_rows


def _stored_bags(star: Star):
    return {name: spark_rows(star.stored(name)) for name in STAR_TABLES}


def _rows(spark, text_rows):
    """Landing rows for a hand-written batch (invented values, made up for the test)."""
    out = []
    for r in text_rows:
        t, typ, pid, cid, brand, price, uid, sess = r
        out.append(
            (
                dt.datetime.fromisoformat(t),
                typ,
                pid,
                cid,
                brand,
                price,
                uid,
                sess,
            )
        )
    raw = spark.createDataFrame(out, LANDING_SCHEMA)
    return apply_null_tokens(fill_null(raw, "brand", "other"))


# Two small batches with an exact duplicate, a missing brand, ids that differ in
# the last digit, a brand with a comma, NULL keys and a literal NULL-token brand.
# Each is cleaned and read through the stage's NULL tokens.  The values are
# made up for the test.
BATCH_1 = [
    ("2024-01-07 10:00:00", "view", 1, 1487580000000000001, "acme", 2.62, 10, "s1"),
    ("2024-01-07 10:00:00", "view", 1, 1487580000000000001, "acme", 2.62, 10, "s1"),
    ("2024-01-07 10:00:00", "view", 2, 1487580000000000002, None, 5.00, 11, "s2"),
    ("2024-01-13 23:59:59", "purchase", 2, 1487580000000000002, "x,y", 5.00, 11, "s3"),
    ("2024-02-29 00:00:00", "cart", 3, None, "acme", 1.50, 12, "s4"),
    ("2024-02-29 00:00:01", "cart", 3, 1487580000000000001, "acme", 1.50, 12, None),
]
BATCH_2 = [
    ("2024-01-07 10:00:00", "view", 1, 1487580000000000001, "acme", 2.62, 10, "s1"),
    ("2024-02-29 00:00:00", "cart", 3, None, "acme", 1.50, 12, "s4"),
    ("2024-02-29 00:00:01", "cart", 3, 1487580000000000001, "acme", 1.50, 12, None),
    ("2024-03-01 08:00:00", "purchase", 4, 1487580000000000003, "NULL", 9.99, 10, "s1"),
    ("2024-03-01 09:00:00", "purchase", 1, 1487580000000000001, "zeta", 2.62, 10, "s5"),
    ("2024-03-01 09:00:00", "purchase", 1, 1487580000000000001, "zeta", 2.62, 10, "s5"),
]
T1 = dt.datetime(2024, 3, 2, 1, 15)
T2 = dt.datetime(2024, 3, 3, 1, 15)


def _counts(star):
    return {r["table_name"]: r["n_rows"] for r in table_counts(star.tables()).collect()}


@pytest.mark.parametrize(
    "null_safe,after_2,after_22",
    [
        (False, [6, 4, 5, 5, 7, 8], [6, 4, 6, 6, 8, 9]),
        (True, [6, 4, 4, 5, 6, 7], [6, 4, 4, 5, 6, 7]),
    ],
)
def test_hand_written_batches(spark, null_safe, after_2, after_22):
    root = scratch_path(spark, "t-star")
    b1, b2 = _rows(spark, BATCH_1), _rows(spark, BATCH_2)
    star = load_star(spark, root, b1, 1, T1, null_safe)
    assert [_counts(star)[n] for n in STAR_TABLES] == [4, 3, 3, 3, 5, 5]
    load_star(spark, root, b2, 2, T2, null_safe)
    assert [_counts(star)[n] for n in STAR_TABLES] == after_2
    load_star(spark, root, b2, 3, T2, null_safe)
    assert [_counts(star)[n] for n in STAR_TABLES] == after_22
    dow = {r["event_time"].date(): r["day_of_week"] for r in star.read("dim_event").collect()}
    assert dow[dt.date(2024, 1, 7)] == 0 and dow[dt.date(2024, 1, 13)] == 6 and dow[dt.date(2024, 2, 29)] == 4


def test_rerun_of_a_load_changes_nothing(spark):
    root = scratch_path(spark, "t-star")
    b1, b2 = _rows(spark, BATCH_1), _rows(spark, BATCH_2)
    star = bootstrap_star(spark, root, b1, T1)
    load_star(spark, root, b2, 2, T2)
    before = _stored_bags(star)
    load_star(spark, root, b2, 2, T2)
    after = _stored_bags(star)
    for name in STAR_TABLES:
        assert same_bag(before[name], after[name]), name


def test_set_based_replay_equals_one_load_at_a_time(spark, sf0001):
    batches = schedule_batches(spark, sf0001)
    fast = replay_schedule(spark, scratch_path(spark, "t-fast"), batches, bootstrap_load=1)
    slow = replay_schedule(spark, scratch_path(spark, "t-slow"), batches, bootstrap_load=1, one_load_at_a_time=True)
    a, b = _stored_bags(fast), _stored_bags(slow)
    for name in STAR_TABLES:
        assert len(a[name]) == len(b[name]), name
        assert same_bag(a[name], b[name]), name


def test_every_fact_key_resolves_and_keys_are_unique(spark, sf0001):
    star = replay_schedule(spark, scratch_path(spark, "t-keys"), schedule_batches(spark, sf0001))
    facts = star.read(FACT_NAME)
    for spec in DIMENSIONS:
        if spec.key_col is None:
            continue
        dim = star.read(spec.name)
        assert dim.select(spec.key_col).distinct().count() == dim.count()
        if spec.key_col in facts.columns:
            assert facts.join(dim, spec.key_col, "left_anti").count() == 0


def test_null_safe_replay_of_a_batch_adds_nothing(spark, sf0001):
    batches = schedule_batches(spark, sf0001).withColumn("brand", F.coalesce("brand", F.lit("other")))
    root = scratch_path(spark, "t-ns")
    apply_loads(spark, root, batches.withColumn(LOAD_ID, F.lit(1).cast("long")), null_safe=True)
    star = Star(spark, root)
    before = _counts(star)
    replay = batches.withColumn(LOAD_ID, F.lit(2).cast("long"))
    apply_loads(spark, root, replay, null_safe=True)
    assert _counts(star) == before


def test_as_of_equals_replay_of_earlier_loads(spark, sf0001):
    batches = schedule_batches(spark, sf0001)
    full = replay_schedule(spark, scratch_path(spark, "t-full"), batches)
    k = 40
    part = replay_schedule(spark, scratch_path(spark, "t-part"), batches.where(F.col(LOAD_ID) <= k))
    for name in STAR_TABLES:
        assert same_bag(spark_rows(as_of(full, name, load_id=k)), spark_rows(part.read(name))), name


def test_restore_then_reload_rebuilds_the_same_star(spark, sf0001):
    batches = schedule_batches(spark, sf0001)
    star = replay_schedule(spark, scratch_path(spark, "t-rr"), batches)
    before = _stored_bags(star)
    cut = dt.datetime(2024, 2, 15, 1, 0)
    restore_star(star, ts=cut)
    for name in STAR_TABLES:
        assert star.stored(name).where(F.col(LOADED_AT) > F.lit(cut)).count() == 0
    apply_loads(spark, star.root, batches.where(F.col(LOADED_AT) > F.lit(cut)))
    after = _stored_bags(star)
    for name in STAR_TABLES:
        assert same_bag(before[name], after[name]), name


def test_restored_table_keeps_keys_and_next_load_continues_above(spark):
    root = scratch_path(spark, "t-restore")
    b1, b2 = _rows(spark, BATCH_1), _rows(spark, BATCH_2)
    star = bootstrap_star(spark, root, b1, T1)
    load_star(spark, root, b2, 2, T2)
    restored = restore(star, "dim_brand", load_id=1)
    assert sorted(r["brand_id"] for r in restored.collect()) == [1, 2, 3]
    load_star(spark, root, b2, 2, T2)
    assert sorted(r["brand_id"] for r in star.read("dim_brand").collect()) == [1, 2, 3, 4, 5]


def test_empty_batch_is_no_error(spark):
    root = scratch_path(spark, "t-empty")
    empty = spark.createDataFrame([], LANDING_SCHEMA)
    assert apply_loads(spark, root, empty.select(*LANDING_COLUMNS, F.lit(1).cast("long").alias(LOAD_ID), F.lit(T1).alias(LOADED_AT))) == []
    assert all(n == 0 for n in _counts(Star(spark, root)).values())


def test_late_events_report_is_consistent(spark, sf0001):
    from clickstar.jobs.schedule import late_events_by_load, schedule_star

    rows = late_events_by_load(spark, sf0001).collect()
    assert len(rows) == 97
    assert all(0 <= r["late_rows"] <= r["batch_rows"] for r in rows)
    assert rows and min(r[LOAD_ID] for r in rows if r["late_rows"] > 0) > 1
    batches = schedule_batches(spark, sf0001)
    assert sum(r["batch_rows"] for r in rows) == batches.count()
    star = schedule_star(spark, sf0001)
    assert sum(r["late_pairs_added"] for r in rows) <= star.read("dim_event").count()


def test_lookups_of_a_hot_brand_agree_whether_broadcast_or_spread(spark, monkeypatch):
    rows = spark.createDataFrame([("other" if i % 3 else f"b{i}", i) for i in range(90)] + [(None, 0)], "brand string, n long")
    dim = rows.select("brand").distinct().withColumn("brand_id", F.length("brand").cast("long"))
    small = spark_rows(fact.lookup_hot(rows, dim, ["brand"], "brand_id"))
    monkeypatch.setattr(fact, "MOST_BROADCAST", 0)
    large = spark_rows(fact.lookup_hot(rows, dim, ["brand"], "brand_id"))
    assert len(small) == 90 and same_bag(small, large)
