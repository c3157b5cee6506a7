"""Quality rules: how often a line recurs across the documents of a host, and what a document is without such lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import WordCodes, texts, windows
from clickstar.session import cut_lineage

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
_NUMBER = re.compile(rb"[0-9]+")
_SPACES = [bytes([c]) for c in b"\t\n\v\f\r "]
_SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]
_PROFILE = {
    "id": "long", "host": "string", "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "copy": "long", "lines": "array<struct<place:int,line:long,words:int>>",
}


def line_frequency_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    least_docs: int = 20, most_removed_percent: int = 50,
) -> DataFrame:
    """Judge each document by its own statistics and by the lines that recur across its host.

    A line is normalised (A-Z in lower case, single spaces, numbers as 0) and hashed. It is boilerplate
    where at least ``least_docs`` different documents of the host hold it, however large the host is;
    exact copies of a document count once. A document is kept if it has
    ``LEAST_WORDS`` words, is not mostly repeated phrases, and boilerplate lines hold no more than
    ``most_removed_percent`` of its words.

    Returns the id, the statistics, ``base_failed``, ``removed_words``, ``removed_lines`` (places of
    boilerplate lines, from 0) and ``kept``, one row per row of ``docs``. A null text is an empty one and
    fails; documents without a host form one host of their own.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    profiles = source.mapInArrow(_profile, ", ".join(f"{k} {v}" for k, v in _PROFILE.items()))
    profiles = cut_lineage(profiles.withColumn("host", F.coalesce("host", F.lit(""))).withColumn("row", F.monotonically_increasing_id()))

    lines = profiles.select("row", "host", "copy", F.explode("lines").alias("l")).select("row", "host", "copy", "l.*")
    held = lines.groupBy("host", "line", "copy").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("*").alias("held"))
    boilerplate = held.where(F.col("held") >= least_docs)
    removed = (
        lines.join(boilerplate.select("host", "line"), ["host", "line"]).groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("place")).alias("removed_lines"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return (
        profiles.drop("lines", "copy", "host").join(removed, "row", "left").drop("row")
        .withColumns({"removed_words": F.coalesce("removed_words", F.lit(0)), "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") * 100 <= F.col("n_words") * most_removed_percent))
        .withColumnRenamed("id", id_col)
    )


def drop_lines(text: str, places: str) -> F.Column:
    """The text without the lines at the given places; whole where there are none."""
    rest = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i))
    return F.when(F.col(places).isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    kinds = [pa.int64()] * 6 + [pa.list_(pa.struct({"place": pa.int32(), "line": pa.int64(), "words": pa.int32()}))]
    for batch in batches:
        rows = [_measure(t, codes) for t in texts(batch, "text")]
        columns = list(zip(*rows, strict=True)) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("host"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], list(_PROFILE)
        )


def _measure(text: bytes, codes: WordCodes) -> tuple:
    words = text.split()
    runs = windows(codes.of(words), 3) if len(words) > 2 else np.empty(0, np.uint64)
    _, where, count = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[where] > 1) if runs.size else np.empty(0, np.int64)
    in_repeat = np.zeros(len(words), bool)
    for i in range(3):
        in_repeat[starts + i] = True
    chars = len(text.decode("utf-8", "replace")) - sum(map(text.count, _SPACES))
    lines = [(i, x, p) for i, x in enumerate(text.split(b"\n")) if (p := x.split())]
    hashed = [{"place": i, "line": _signed(_NUMBER.sub(b"0", b" ".join(p).lower())), "words": len(p)} for i, _, p in lines]
    return (
        len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines) - len({x for _, x, _ in lines}),
        int(in_repeat.sum()), _signed(text), hashed,
    )


def _signed(value: bytes) -> int:
    code = xxhash.xxh64_intdigest(value)
    return code - (code >> 63 << 64)
