"""Which load takes the rows of each file. The rows are made up."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from clickstar.jobs import schedule
from clickstar.plans.batches import attach_loads
from clickstar.schemas import LANDING_SCHEMA

START = dt.datetime(2024, 1, 1)


def test_rows_get_their_files_load_without_being_moved(spark):
    runs = spark.createDataFrame([(n, START + dt.timedelta(days=n)) for n in range(1, 201)], "load_id long, run_at timestamp_ntz")
    files = spark.range(2_000).select(F.col("id").alias("file_id"), F.lit(START).cast("timestamp_ntz").alias("arrived_at"))
    late = spark.createDataFrame([(5_000, START + dt.timedelta(days=2, hours=1)), (6_000, START + dt.timedelta(days=900))], "file_id long, arrived_at timestamp_ntz")
    rows = spark.createDataFrame([(7, "a"), (7, "a"), (5_000, "b"), (6_000, "c"), (None, "d")], "file_id long, text string")
    found = attach_loads(rows, files.union(late), runs)
    assert sorted((r.text, r.load_id) for r in found.collect()) == [("a", 1), ("a", 1), ("b", 3), ("c", None), ("d", None)]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_reconciling_loads_prepares_their_batches_once(spark, monkeypatch):
    at = START + dt.timedelta(days=1)
    row = {"event_time": START, "event_type": "view", "product_id": 1, "category_id": 2, "brand": "runail", "price": 3.5, "user_id": 4, "user_session": "s"}
    rows = [tuple({**row, **other}[name] for name in LANDING_SCHEMA.names) + (1, at) for other in ({}, {"user_id": None})]
    schema = StructType([*LANDING_SCHEMA.fields, StructField("load_id", LongType()), StructField("loaded_at", TimestampNTZType())])
    prepared = []

    def batches(*_):
        prepared.append(spark.createDataFrame(rows, schema))
        return prepared[-1]

    monkeypatch.setattr(schedule, "schedule_batches", batches)
    monkeypatch.setattr(schedule, "load_runs", lambda *_: spark.createDataFrame([(1, at), (2, at)], "load_id long, run_at timestamp_ntz"))
    found = schedule.load_reconciliation(spark, "").collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, 1, 1), (2, 0, 0, 0, 0)]
    assert len(prepared) == 1
