"""What a load writes follows the size of its rows, not the session's number of partitions. The rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from clickstar.operators.dimensions import dimension_additions
from clickstar.operators.keys import assign_keys
from clickstar.schemas import CATEGORY, PRODUCT
from clickstar.session import lists_many_files, setting
from clickstar.sources import exports


def test_few_new_keys_lie_in_few_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "200"):
        keyed = assign_keys(spark.range(50).select(F.col("id").cast("string").alias("name")), ["name"], "key", start=7)
        assert keyed.rdd.getNumPartitions() < 20
        rows = keyed.orderBy("key").collect()
    assert [r.key for r in rows] == list(range(8, 58))
    assert [r.name for r in rows] == sorted(str(n) for n in range(50))


def test_a_pattern_of_many_files_is_listed_by_few_tasks(spark, tmp_path):
    for n in range(200):
        (tmp_path / f"{n}.txt").write_text(f"{n}")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    found = lists_many_files(lambda spark: spark.read.text(f"{tmp_path}/*.txt"))(spark)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert found.count() == 200


def _plan(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def test_each_export_line_is_parsed_once(spark, capsys):
    line = "2024-01-01 00:00:00 UTC,view,1,2,,acme,1.5,3,s"
    lines = spark.createDataFrame([(line,), (None,), ("",), ("1,2",), ('\ufeff,"",,,,"a,""b""",,,\r',)], "line string")
    checked = exports.validate(lines)
    assert _plan(checked, capsys).count("from_csv") == 1
    found = {r.line: (r.reason, r["__val_event_type"], r["__val_brand"]) for r in checked.collect()}
    assert found[line] == (None, "view", "acme")
    assert found[""][0] == found["1,2"][0] == "field_count"
    assert found[None] == (None, None, None)
    assert found[lines.collect()[4].line] == (None, None, 'a,"b"')


def test_a_dimension_merge_reads_its_batch_once(spark, tmp_path, capsys):
    rows = [(1, None, 1), (1, None, 2), (None, 5, 2), (None, 5, 3), (2, 5, 3), (None, 6, 3)]
    spark.createDataFrame(rows, "product_id long, category_id long, load_id long").write.parquet(f"{tmp_path}/batch")
    batch = spark.read.parquet(f"{tmp_path}/batch")
    existing = spark.createDataFrame([(None, 5)], "product_id long, category_id long")
    added = dimension_additions(existing, batch, PRODUCT)
    assert _plan(added, capsys).count("FileScan") == 1
    by_load = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert by_load(added) == [(1, 1), (2, 3), (None, 2), (None, 3)]
    assert by_load(dimension_additions(existing, batch, CATEGORY)) == [(6, 3), (None, 1), (None, 2)]
