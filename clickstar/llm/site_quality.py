"""Quality of documents: a text classifier, steadied by what is known of the site and section they come from.

Two logistic models over words and word beginnings, fitted on labelled documents, give the evidence of
the text for good quality and for toxic language. The share of good documents of a site is the mean of
its documents' evidence, shrunk toward the share overall; that of a section is shrunk toward its site's.
How strongly follows from how far the groups differ from each other, beyond chance (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import MEMO_WORDS, texts
from clickstar.session import cut_lineage

#: Labelled documents that the models are fitted on at most, chosen by a hash of the id.
MOST_LABELLED = 12_000
_SLOTS = 1 << 18
_BEGINNING, _ENDING = 5, 2
_STEPS = 60
#: Documents' worth of doubt in the share of a feature, so that rare ones count for little.
_DOUBT = 10


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", levels: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """Judge every document by its text and by its place in the site given by ``levels``, outermost first.

    ``labels`` has the id, ``quality`` (1 good) and ``toxic`` (1 toxic); rows with a null are not used. Returns
    one row per row of ``docs``: the id, ``quality`` and ``toxic`` as probabilities and ``kept``, true for
    good documents that are not toxic. A null text has no words and is judged by what empty texts and its
    site are like; a null level is a group of its own. Without any labels every document has even odds and is kept.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.array(*(F.col(c).cast("string") for c in levels)).alias("site"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("quality").cast("int").alias("quality"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    labelled = source.drop("site").join(F.broadcast(sample), "id").mapInArrow(_features, "id long, quality int, toxic int, slots array<int>").toArrow()
    slots = [np.asarray(s.as_py(), np.int64) for s in labelled["slots"]]
    models = np.stack([_fit(slots, labelled[target].to_numpy()) for target in ("quality", "toxic")])
    shared = source.sparkSession.sparkContext.broadcast(models.astype(np.float32))

    scored = cut_lineage(source.mapInArrow(lambda b: _score(b, shared.value), "id long, site array<string>, good double, toxic double"))
    names = [f"level_{i}" for i in range(len(levels))]
    placed = scored.withColumns({name: F.coalesce(F.col("site")[i], F.lit("")) for i, name in enumerate(names)})
    shares, overall = _site_shares(placed.withColumn("p", _chance(F.col("good"))), names)
    quality = _chance(F.col("good") + _logit(F.col("share")) - float(np.log(overall / (1 - overall))))
    return (
        placed.join(shares, names).select(F.col("id").alias(id_col), quality.alias("quality"), _chance(F.col("toxic")).alias("toxic"))
        .withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") <= 0.5))
    )


def _site_shares(placed: DataFrame, names: list[str]) -> tuple[DataFrame, float]:
    """The shrunk share of good documents of each innermost group, and the share overall."""
    groups = placed.groupBy(*names).agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    overall = groups.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 0.001), 0.999)
    above = groups.select(*names).withColumn("share", F.lit(overall))
    for depth in range(1, len(names) + 1):
        at = names[:depth]
        level = groups.groupBy(*at).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(above.select(*at, "share").distinct(), at)
        apart, chance = level.agg(
            F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("share"), 2)) / F.sum("n"),
            F.sum(F.col("share") * (1 - F.col("share"))) / F.sum("n"),
        ).first()
        spread = max((apart or 0) - (chance or 0), 1e-4)
        strength = max(overall * (1 - overall) / spread - 1, 1.0)
        shrunk = level.select(*at, ((F.col("good") + strength * F.col("share")) / (F.col("n") + strength)).alias("share"))
        above = groups.select(*names).join(shrunk, at)
    return above, overall


def _chance(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(share: Column) -> Column:
    kept = F.greatest(F.least(share, F.lit(0.999)), F.lit(0.001))
    return F.ln(kept / (1 - kept))


class _Slots(dict):
    """The features of a word: the word itself, how it begins and how it ends."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        parts = (text, text[:_BEGINNING], text[-_ENDING:])
        self[word] = found = tuple(xxhash.xxh32_intdigest(part, i) % _SLOTS for i, part in enumerate(parts))
        return found

    def of(self, text: bytes) -> np.ndarray:
        """Each feature of a text once; one more, below 256, tells its length and how much it repeats itself."""
        words = text.lower().split()
        own = set(words)
        shape = min(len(words).bit_length(), 15) * 16 + 15 * len(own) // max(1, len(words))
        return np.unique(np.append(np.array([self[w] for w in own], np.int32).ravel(), np.int32(shape)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = _Slots()
    for batch in batches:
        found = pa.array([slots.of(t) for t in texts(batch, "text")], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "quality", "toxic")), found], ["id", "quality", "toxic", "slots"])


def _score(batches: Iterator[pa.RecordBatch], models: np.ndarray) -> Iterator[pa.RecordBatch]:
    slots = _Slots()
    for batch in batches:
        found = [slots.of(t) for t in texts(batch, "text")]
        values = np.array([_logits(models, s) for s in found]).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("site"), pa.array(values[:, 0]), pa.array(values[:, 1])], ["id", "site", "good", "toxic"])


def _logits(models: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return models[:, -1] + models[:, slots].sum(axis=1, dtype=np.float64)


def _fit(slots: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Logistic regression on features valued by how unevenly the classes use them; the last weight is the constant."""
    if not slots:
        return np.zeros(_SLOTS + 1)
    share = np.clip(target.mean(), 0.01, 0.99)
    every, row = np.concatenate(slots).astype(np.int64), np.repeat(np.arange(len(slots)), [s.size for s in slots])
    held, positive = np.bincount(every, minlength=_SLOTS), np.bincount(every, target[row], _SLOTS)
    odds = (positive + _DOUBT * share) / (held - positive + _DOUBT * (1 - share))
    value = np.log(odds * (1 - share) / share)
    value *= np.abs(value)
    weights, squares = np.zeros(_SLOTS + 1), np.full(_SLOTS + 1, 1e-8)
    weights[-1] = np.log(share / (1 - share))
    for _ in range(_STEPS):
        logits = weights[-1] + np.bincount(row, (weights[:-1] * value)[every], len(slots))
        error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - target) / len(slots)
        slope = np.append(np.bincount(every, error[row], _SLOTS) * value + 1e-3 * weights[:-1], error.sum())
        squares += slope**2
        weights -= 0.05 * slope / np.sqrt(squares)
    weights[:-1] *= value
    return weights
