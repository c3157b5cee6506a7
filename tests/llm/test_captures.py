"""Capture histories of many small archives."""

from clickstar.llm import captures


def test_small_archives_are_merged_in_ranges_too(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "CAPTURES_PER_RANGE", 200)
    pages = spark.range(0, 400, numPartitions=80).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url", "'x' AS html")
    captures.write_archives(pages, str(tmp_path / "w"))
    assert len(list((tmp_path / "w").glob("*.gz"))) == 80
    found = captures.capture_history(spark, str(tmp_path / "w")).orderBy("history_range", "place").collect()
    assert len(found) == 400 and len({r.history_range for r in found}) > 1
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_large_and_repeated_ids_keep_their_own_payloads(spark, tmp_path):
    """Ids made by a hash, and one id with two pages, of which one is like the page of another id."""
    long = "z" * 1000
    rows = [(10**12, "http://a.org/", "x"), (2**62, "http://a.org/b", None), (-5, None, "y"), (1, "http://b.org/", long), (1, "http://b.org/", "short"), (9, "http://b.org/9", long)]
    captures.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in captures.capture_history(spark, str(tmp_path / "w")).collect())
    assert found == [(-5, 1, "response", None), (1, 5, "response", None), (1, 1000, "revisit", 9), (9, 1000, "response", None), (10**12, 1, "response", None), (2**62, 0, "response", None)]
