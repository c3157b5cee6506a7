"""Language of documents, by a small recurrent network that reads their bytes in both directions.

Texts are read in stretches of ``WIDTH`` bytes. In each, one chain of gated recurrent units runs forwards and one
backwards; at every byte both states together give the chance of each language. The chances of a whole text are
the mean over all its bytes. The network is trained here, by backpropagation through time, on stretches of
documents whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.words import pieces, texts
from clickstar.session import cut_lineage

#: Language of texts without a letter.
UNKNOWN = "und"
WIDTH = 64
#: Stretches of each language that the network learns from at most, one per distinct text, chosen by its hash.
MOST_STRETCHES = 3000
_UNITS = 16
_ROWS = 1024
_BYTES = 1 << 20
_STEPS, _BATCH, _RATE = 400, 64, 0.015
#: Stands for the bytes after the end of a text.
_PAD = 256
_LETTER = regex.compile(r"\p{L}")


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every document from its text alone.

    Learns from the texts with a language that ``held_out`` is not true for. Returns one row per row of ``docs``:
    the id, ``held_out``, ``lang_pred`` and ``score``, the mean chance of that language over all bytes. A text that
    is null or has no letter is ``UNKNOWN`` with score 0, and so is every text if there is nothing to learn from.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
    )
    names, weights = learn(source.where("not held_out and lang is not null").select("lang", "text"))
    shared = source.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for some in pieces(texts(batch, "text"), _BYTES) for p in _chances(some, shared.value)]
            best = [None if p is None else int(p.argmax()) for p in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array([UNKNOWN if b is None else names[b] for b in best], pa.string()),
                pa.array([0.0 if b is None else float(p[b]) for b, p in zip(best, found, strict=True)], pa.float64()),
            ], ["id", "held_out", "lang_pred", "score"])

    return source.drop("lang").mapInArrow(predict, "id long, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)


def learn(known: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """The languages in ``known`` (``lang``, ``text``), and the weights of a network trained to tell them apart."""
    cut = cut_lineage(known.mapInArrow(_stretches, "lang string, place long, stretch binary").dropDuplicates(["lang", "place"]))
    # Most of a frequent language is left out before its stretches meet in one task.
    near = cut.join(cut.groupBy("lang").count(), "lang").where(F.col("place") / 2.0**63 * F.col("count") <= 2 * MOST_STRETCHES)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = near.select("lang", "place", "stretch", rank.alias("rank")).where(F.col("rank") <= MOST_STRETCHES).toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    langs = sample["lang"].to_pylist()
    names = sorted(set(langs))
    at = {name: i for i, name in enumerate(names)}
    rows = _padded([np.frombuffer(s, np.uint8) for s in sample["stretch"].to_pylist()])
    return names, train(rows, np.array([at[x] for x in langs], np.int64), len(names))


def train(stretches: np.ndarray, labels: np.ndarray, kinds: int) -> list[np.ndarray]:
    """Fit the network to labelled stretches; every label is seen equally often."""
    draw = np.random.default_rng(5)
    shapes = [(3, 2, _PAD + 1, _UNITS), (2, 2, _UNITS, _UNITS), (2, _UNITS, _UNITS), (2, _UNITS, kinds), (kinds,)]
    weights = [draw.normal(0, 0.2, s).astype(np.float32) for s in shapes]
    if kinds < 2:
        return weights
    groups = [np.flatnonzero(labels == k) for k in range(kinds)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, _STEPS + 1):
        wanted = draw.integers(0, kinds, _BATCH)
        rows = stretches[[draw.choice(groups[k]) for k in wanted]]
        rate = _RATE * min(1.0, 2 * (1 - (step - 1) / _STEPS))
        for w, slope, m, v in zip(weights, _slopes(weights, rows, wanted), first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return weights


def _read(weights: list[np.ndarray], rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Chance of each language at each byte (byte, row, language); ``trace`` receives the states for training."""
    inputs, gates, candidates, out, constant = weights
    width, n = rows.shape[1], len(rows)
    order = np.ascontiguousarray(rows.T)
    state = np.zeros((2, n, _UNITS), np.float32)
    odds = np.zeros((width, n, constant.size), np.float32) + constant
    for t in range(width):
        read = order[t], order[width - 1 - t]
        gate = state @ gates
        for way in (0, 1):
            gate[0, way] += inputs[0, way].take(read[way], axis=0)
            gate[1, way] += inputs[1, way].take(read[way], axis=0)
        np.tanh(gate, out=gate)
        gate *= np.float32(0.5)
        gate += np.float32(0.5)
        new = (state * gate[1]) @ candidates
        for way in (0, 1):
            new[way] += inputs[2, way].take(read[way], axis=0)
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state.copy(), gate, new))
        state -= new
        state *= gate[0]
        state += new
        ahead, back = state @ out
        odds[t] += ahead
        odds[width - 1 - t] += back
    odds -= odds.max(axis=2, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=2, keepdims=True)
    return odds


def _slopes(weights: list[np.ndarray], rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss over all bytes, by backpropagation through time."""
    _, gates, candidates, out, _ = weights
    width, n = rows.shape[1], len(rows)
    trace: list = []
    error = _read(weights, rows, trace)
    error[:, np.arange(n), wanted] -= 1
    error *= (rows.T != _PAD)[:, :, None] / np.float32(max(1, (rows != _PAD).sum()))
    slopes = [np.zeros_like(w) for w in weights]
    slopes[4] += error.sum(axis=(0, 1))
    moved = np.zeros((3, 2, width, n, _UNITS), np.float32)
    back = np.zeros((2, n, _UNITS), np.float32)
    for t in reversed(range(width)):
        before, (keep, use), new = trace[t]
        told = np.stack([error[t], error[width - 1 - t]])
        after = new + keep * (before - new)
        slopes[3] += after.transpose(0, 2, 1) @ told
        back += told @ out.transpose(0, 2, 1)
        into_new = back * (1 - keep) * (1 - new * new)
        through = into_new @ candidates.transpose(0, 2, 1)
        into_gates = np.stack([back * (before - new) * keep * (1 - keep), through * before * use * (1 - use)]) * 2
        slopes[2] += (before * use).transpose(0, 2, 1) @ into_new
        slopes[1] += before.transpose(0, 2, 1) @ into_gates
        back = back * keep + through * use + (into_gates @ gates.transpose(0, 1, 3, 2)).sum(axis=0)
        moved[:2, :, t], moved[2, :, t] = into_gates, into_new
    for way, read in enumerate((rows.T, rows.T[::-1])):
        codes = read.ravel()
        order = np.argsort(codes, kind="stable")
        found, starts = np.unique(codes[order], return_index=True)
        for kind in range(3):
            slopes[0][kind, way, found] = np.add.reduceat(moved[kind, way].reshape(-1, _UNITS)[order], starts)
    return slopes


def _chances(some: list[bytes], weights: list[np.ndarray]) -> list[np.ndarray | None]:
    """The mean chance of each language over the bytes of each text, or None for a text without letters."""
    plain = [text.decode("utf-8", "replace") for text in some]
    read = [i for i, text in enumerate(plain) if _LETTER.search(text)]
    codes = [np.frombuffer(plain[i].lower().encode(), np.uint8) for i in read]
    out: list[np.ndarray | None] = [None] * len(some)
    if not read or not weights[4].size:
        return out
    counts = [-(-c.size // WIDTH) for c in codes]
    rows = _padded([c[i : i + WIDTH] for c in codes for i in range(0, c.size, WIDTH)])
    owner = np.repeat(np.arange(len(read)), counts)
    sums = np.zeros((len(read), weights[4].size))
    for i in range(0, len(rows), _ROWS):
        block = rows[i : i + _ROWS]
        np.add.at(sums, owner[i : i + _ROWS], np.einsum("tnk,nt->nk", _read(weights, block), (block != _PAD).astype(np.float32)))
    for i, total, code in zip(read, sums, codes, strict=True):
        out[i] = np.minimum(total / code.size, 1.0)
    return out


def _padded(stretches: list[np.ndarray]) -> np.ndarray:
    rows = np.full((len(stretches), WIDTH), _PAD, np.int64)
    for row, stretch in zip(rows, stretches, strict=True):
        row[: stretch.size] = stretch
    return rows


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stretch of each text that has letters, from a place that a hash of the text picks."""
    for batch in batches:
        found = []
        for lang, raw in zip(batch.column("lang").to_pylist(), texts(batch, "text"), strict=True):
            text = raw.decode("utf-8", "replace")
            if _LETTER.search(text):
                place, code = xxhash.xxh64_intdigest(raw) >> 1, text.lower().encode()
                start = place % max(1, len(code) - WIDTH + 1)
                found.append((lang, place, code[start : start + WIDTH]))
        columns = list(zip(*found, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.binary()), strict=True)], ["lang", "place", "stretch"])
