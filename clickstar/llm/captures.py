"""WARC archives of web pages, and the histories of captures merged from them.

Archives hold standard WARC 1.1 records. A payload seen before becomes a ``revisit`` that refers to the
record holding it. Reading an archive back gives one sorted run of index lines; runs are merged by a
loser tree into histories ordered by URL key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import cut_lineage

LEAST_SHARED_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000
CAPTURES_PER_RANGE = 20_000
#: Seconds from 1970 to the year 10000.
_DATED = 253_402_300_800
_END = "\r\n\r\n"
_PRINTED = "".join(map(chr, range(33, 127)))
#: Fields of an index line; the first three give its place in the history.
INDEX_FIELDS = ("url_key", "captured_at", "page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "url")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in the new folder ``folder``.

    Of the rows with equal payloads of ``LEAST_SHARED_BYTES`` UTF-8 bytes or more, the one with the largest
    id keeps the payload and the others refer to it. A null payload is empty, a null URL is written as
    ``about:blank``. Ids number the captures in time, and a record's date is its id in seconds since 1970; ids past
    the year 9999 start again from 1970, so that hashed ids have dates too. Rows that repeat an id are records of their own.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha1(F.col("payload").cast("binary"))))
    keepers = rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    revisits = rows.select("id", "digest").join(keepers, "digest").where("id < keeper").select("id", "digest", "keeper").distinct()
    records = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "keeper").mapInArrow(_records, "value string")
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, in one order by URL key, time and id.

    Returns ``INDEX_FIELDS`` and the place as ``history_range`` and ``place`` in it. Digest and size are those
    of the full payload, also for revisits. Each archive is one run, sorted on its own. A sample of all
    lines, picked by their hash so that small archives count too, bounds the ranges, so that none grows with the number of captures, not even those of one URL.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    runs = cut_lineage(archives.mapInArrow(_index, "run array<string>"))
    step = CAPTURES_PER_RANGE // 20
    marks = runs.select(F.explode(F.filter("run", lambda line: F.pmod(F.xxhash64(line), F.lit(step)) == 0)).alias("line")).orderBy("line")
    bounds = [row.line for i, row in enumerate(marks.toLocalIterator()) if i % 20 == 19]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("run").to_pylist():
                ends = [0, *(bisect_left(run, b) for b in bounds), len(run)]
                parts = [(i, run[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
                yield pa.RecordBatch.from_pydict({"history_range": [i for i, _ in parts], "run": [p for _, p in parts]}, pa.schema({"history_range": pa.int64(), "run": pa.list_(pa.string())}))

    merged = runs.mapInArrow(cut, "history_range long, run array<string>").groupBy("history_range").applyInArrow(_merge, "history_range long, place long, line string")
    fields = F.split("line", " ")
    return merged.select("history_range", "place", *(F.nullif(fields[i], F.lit("-")).alias(name) for i, name in enumerate(INDEX_FIELDS))).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "payload_bytes", "refers_to")}
    )


def merge_runs(runs: list[list[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    size = max(1, len(runs))
    sources = [iter(run) for run in runs]
    heads = [next(s, None) for s in sources]

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] <= heads[b]

    losers, best = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = best[2 * node], best[2 * node + 1]
        best[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    winner = best[1] if size > 1 else 0
    while heads and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + size) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top, then path and query, without scheme, ``www`` and fragment."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query}" if parts.query else "")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_record(**row) for row in batch.to_pylist()], pa.string())], ["value"])


def _record(id: int | None, url: str | None, payload: str, keeper: int | None) -> str:
    data = payload.encode()
    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}{_END}"
    kind = "response" if keeper is None else "revisit"
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": _date(id or 0),
        "WARC-Target-URI": quote(url or "about:blank", safe=_PRINTED),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (len(data) if keeper is None else 0),
    }
    if keeper is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{keeper}>"
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + http + (payload if keeper is None else "")


def _date(seconds: int) -> str:
    return (datetime(1970, 1, 1) + timedelta(seconds=seconds % _DATED)).isoformat() + "Z"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            run = sorted(_lines(gzip.decompress(content.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array([run], pa.list_(pa.string()))], ["run"])


def _lines(archive: bytes) -> Iterator[str]:
    """One index line per record, read by its declared length."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in archive[at:start].decode().split("\r\n")[1:] if x)
        block = archive[start : start + int(head["Content-Length"])]
        body = block.index(b"\r\n\r\n") + 4
        declared = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if head["WARC-Type"] == "response":
            size = len(block) - body
            if hashlib.sha1(block[body:]).hexdigest() != declared:
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        else:
            size = int(block[:body].rpartition(b"Content-Length: ")[2])
        number = head["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
        refers = head.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
        url = head["WARC-Target-URI"]
        yield " ".join((url_key(url), head["WARC-Date"], number.zfill(19) if number else "-", head["WARC-Type"], declared, str(size), refers or "-", url))
        at = start + len(block) + 4


def _merge(table: pa.Table) -> pa.Table:
    lines = list(merge_runs(table.column("run").to_pylist()))
    return pa.table({"history_range": pa.array([table.column("history_range")[0].as_py()] * len(lines), pa.int64()), "place": pa.array(range(len(lines)), pa.int64()), "line": pa.array(lines, pa.string())})
