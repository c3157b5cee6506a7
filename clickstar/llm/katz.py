"""A Katz backoff language model of word triples, trained on the corpus, and the log probability of each document under it.

Every word of the training texts counts as itself. Triples, pairs and single words are counted in tables that
grow with the corpus and stay distributed. Counts are summed within each task first and dealt out by the
whole triple, so that a frequent history is spread over many tasks. Good-Turing takes a part of each count, and
the mass set free goes to the words unseen after that history, in proportion to their probability after the
shorter one. So the probabilities after each history sum to one. Words never seen share the mass of those seen once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import MEMO_WORDS, WordCodes, pieces, texts, windows
from clickstar.session import cut_lineage, stored

#: Words of this share travel to the tasks with their counts; the counts of rarer ones are joined.
SHIPPED_SHARE = 1 / 1_000_000
DISCOUNTED = 5
#: Text whose triples are counted at a time.
_BYTES = 1 << 23


class BackoffModel(NamedTuple):
    """Probabilities of seen triples, pairs and words, and what a history leaves to each word unseen after it."""

    triples: DataFrame
    after_pair: DataFrame
    pairs: DataFrame
    after_word: DataFrame
    words: DataFrame
    unseen: float


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model of those that ``held_out`` is not true for.

    Tokens are the words, A-Z in lower case, and one end per text; a null text is just its end. Returns one
    row per row of ``docs``: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single tokens with 0.1 added to each count) and
    ``score`` (log10 probability by the backoff model). With nothing to learn from, all words are unseen.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    train = source.where("not held_out").select("text")
    counts = cut_lineage(train.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shipped = counts.where(F.col("n") >= max(1, total * SHIPPED_SHARE)).toArrow()
    shared = source.sparkSession.sparkContext.broadcast(_Counts(shipped["word"].to_numpy(), shipped["n"].to_numpy()))
    # From here on frequent words have small numbers, which take up less of every table and shuffle than codes do.
    counts = cut_lineage(counts.mapInArrow(lambda b: _numbered(b, shared.value), "word long, n long"))
    scored = source.mapInArrow(
        lambda b: _score(b, shared.value), "id long, held_out boolean, text_code long, n_tokens long, n_known long, base double, tail array<long>"
    )
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    tail = (
        scored.select("row", F.explode("tail").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.count("n").alias("tail_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("tail_base"))
    )

    model = backoff_model(train, counts, shared)
    triple = "text_code long, first long, second long, word long"
    triples_of = lambda docs: docs.mapInArrow(lambda b: _triples(b, shared.value), triple)
    learned = triples_of(train).join(model.triples, ["first", "second", "word"]).select("text_code", F.log10("p3").alias("log_p"))
    others = log_probabilities(triples_of(source.where("held_out").select("text")), model).select("text_code", "log_p")
    # Copies of a text have one code, and the same mean.
    means = learned.unionByName(others).groupBy("text_code").agg(F.avg("log_p").alias("mean"))
    return scored.join(tail, "row", "left").join(means, "text_code", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("tail_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + 0.1 * (types + 1)))).alias("base_score"),
        (F.col("mean") * F.col("n_tokens")).alias("score"),
    )


def backoff_model(train: DataFrame, counts: DataFrame, frequent: Broadcast[_Counts] | None = None) -> BackoffModel:
    """Learn from the column ``text`` of ``train``; ``counts`` has its words with how often each occurs.

    A word is its code, or a small number if it is among the ``frequent`` ones.
    """
    total, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    unseen = min(max(once, 1) / max(total, 1), 0.5)
    words = counts.select("word", (F.col("n") * ((1 - unseen) / max(total, 1))).alias("p1"))

    triples = train.mapInArrow(lambda b: _count_triples(b, frequent.value if frequent else _Counts(*np.empty((2, 0), np.int64))), "first long, second long, word long, n long").groupBy("first", "second", "word").agg(F.sum("n").alias("n"))
    triples = stored(triples, "triples")
    pairs = _discounted(stored(triples.groupBy("second", "word").agg(F.sum("n").alias("n")), "pairs"))
    after_word = stored(_left_over(pairs.join(words, "word"), ["second"], "p1", "left1"), "after-word")
    pairs = stored(pairs.join(after_word, "second").select("second", "word", (F.col("kept") / F.col("total")).alias("p2")), "pair-shares")
    triples = _discounted(triples)
    after_pair = stored(_left_over(triples.join(pairs, ["second", "word"]), ["first", "second"], "p2", "left2"), "after-pair")
    triples = triples.join(after_pair, ["first", "second"]).select("first", "second", "word", (F.col("kept") / F.col("total")).alias("p3"))
    return BackoffModel(triples, after_pair.drop("total"), pairs, after_word.drop("total"), words, unseen)


def log_probabilities(tokens: DataFrame, model: BackoffModel) -> DataFrame:
    """``tokens`` (``first``, ``second``, ``word``) with ``log_p``, the log10 probability of the word after the two before it."""
    found = (
        tokens.join(model.triples, ["first", "second", "word"], "left").join(model.after_pair, ["first", "second"], "left")
        .join(model.pairs, ["second", "word"], "left").join(model.after_word, "second", "left").join(model.words, "word", "left")
    )
    one = F.lit(1.0)
    shorter = F.coalesce("p2", F.coalesce("left1", one) * F.coalesce("p1", F.lit(model.unseen)))
    return found.select(*tokens.columns, F.log10(F.coalesce("p3", F.coalesce("left2", one) * shorter)).alias("log_p"))


def _left_over(seen: DataFrame, history: list[str], shorter: str, name: str) -> DataFrame:
    """Each history's total count, and the factor for the shorter history's probabilities of words unseen after it."""
    sums = seen.groupBy(*history).agg(F.sum("n").alias("total"), F.sum(F.col("n") - F.col("kept")).alias("free"), F.sum(shorter).alias("taken"))
    return sums.select(*history, "total", (F.col("free") / F.col("total") / (1 - F.col("taken"))).alias(name))


def _discounted(table: DataFrame) -> DataFrame:
    """The table with ``kept``, what Good-Turing leaves of each count ``n``."""
    of = np.zeros(DISCOUNTED + 3)
    for n, rows in table.groupBy(F.least("n", F.lit(DISCOUNTED + 2))).count().collect():
        of[n] = rows
    taken = F.array(*(F.lit(float(t)) for t in _discounts(of)))
    return table.withColumn("kept", F.col("n") - F.get(taken, F.least("n", F.lit(DISCOUNTED + 1)).cast("int")))


def _discounts(of: np.ndarray) -> np.ndarray:
    """What Good-Turing takes from counts 0, 1, ..., ``DISCOUNTED`` and, the same as from the last, from larger ones.

    ``of`` says how many entries have each count.
    """
    taken = np.full(DISCOUNTED + 2, 0.5)
    taken[0] = 0
    common = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / max(of[1], 1)
    for r in range(1, DISCOUNTED + 1):
        if of[r] and of[r + 1] and common < 1:
            ratio = ((r + 1) * of[r + 1] / of[r] / r - common) / (1 - common)
            if 0 < ratio < 1:
                taken[r] = r * (1 - ratio)
    taken[-1] = min(taken[DISCOUNTED], 1.0)
    return taken


class _Counts:
    """Counts of the more frequent words, ordered by code."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]


class _Places(dict):
    """Place of a word among the counted words, or ``~code`` if it is none of them."""

    def __init__(self, model: _Counts):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        code = xxhash.xxh64_intdigest(word) >> 1
        at = int(np.searchsorted(self.model.words, code))
        known = at < self.model.words.size and self.model.words[at] == code
        self[word] = at = at if known else ~code
        return at

    def of(self, text: bytes, before: tuple[bytes, ...] = ()) -> np.ndarray:
        words = [*before, *text.lower().split(), b""]
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _numbered(batches: Iterator[pa.RecordBatch], model: _Counts) -> Iterator[pa.RecordBatch]:
    """The counts with small numbers, below zero, in place of the codes of the model's words."""
    for batch in batches:
        codes = batch.column(0).to_numpy()
        at = np.searchsorted(model.words, codes)
        known = np.append(model.words, -1)[at] == codes
        yield pa.RecordBatch.from_arrays([pa.array(np.where(known, ~at, codes)), *batch.columns[1:]], batch.schema.names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        found = [codes.of(text.lower().split()) for text in texts(batch, "text")]
        ends = codes.of([b""] * len(found))
        words, n = np.unique(np.concatenate([*found, ends]) >> np.uint64(1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _token_triples(some: list[bytes], places: _Places) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each token of the texts and the two before it, and the number of tokens of each text.

    A space, which no word holds, stands twice before each text; the empty word ends it.
    """
    found = [~places.of(text, (b" ", b" ")) for text in some]
    return np.concatenate([np.lib.stride_tricks.sliding_window_view(x, 3) for x in found]), np.array([x.size - 2 for x in found])


def _triples(batches: Iterator[pa.RecordBatch], model: _Counts) -> Iterator[pa.RecordBatch]:
    places = _Places(model)
    for batch in batches:
        for some in pieces(texts(batch, "text"), _BYTES):
            found, sizes = _token_triples(some, places)
            keys = np.repeat(np.array([_text_code(t) for t in some]), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(c) for c in found.T.copy())], ["text_code", "first", "second", "word"])


def _count_triples(batches: Iterator[pa.RecordBatch], model: _Counts) -> Iterator[pa.RecordBatch]:
    places = _Places(model)
    for batch in batches:
        for some in pieces(texts(batch, "text"), _BYTES):
            found, _ = _token_triples(some, places)
            flat = windows(found.ravel().view(np.uint64), 3)[::3]
            _, first, n = np.unique(flat, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in found[first].T.copy()), pa.array(n)], ["first", "second", "word", "n"])


def _text_code(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _score(batches: Iterator[pa.RecordBatch], model: _Counts) -> Iterator[pa.RecordBatch]:
    """Single-token figures of each text, and the codes of its words that are not among the counted ones."""
    places, base = _Places(model), np.log10(model.counts + 0.1)
    kinds = {"text_code": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "tail": pa.list_(pa.int64())}
    for batch in batches:
        rows = []
        for text in texts(batch, "text"):
            at = places.of(text)
            found, tail = at[at >= 0], at[:-1][at[:-1] < 0]
            unseen_end = 0 if at[-1] >= 0 else -1.0
            rows.append((_text_code(text), at.size, found.size, float(base[found].sum()) + unseen_end, ~tail))
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("held_out"), *(pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True))], ["id", "held_out", *kinds]
        )
