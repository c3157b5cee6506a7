"""Word collocations of a corpus, counted by prefix-free parsing.

Texts are cut into overlapping chunks. A chunk ends where two neighbouring words have a certain hash, so equal
passages are cut alike wherever they stand, and the next chunk begins with the same two words. Each distinct
chunk is kept once, with its number of occurrences, and phrases are counted inside the distinct chunks. A phrase
belongs to the chunk that it begins in before the shared words, so that none is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.words import WordCodes, code_bitmap, in_bitmap, mix, texts, windows, windows_at
from clickstar.session import cut_lineage

#: Words of the longest phrase. Chunks share one word less.
LONGEST = 3
#: Language of texts without one.
UNKNOWN = "und"
#: One in so many pairs of words ends a chunk.
CHUNK_WORDS = 32
_BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _BREAK * 9)
#: Text whose phrases a task counts at a time.
_BYTES = 1 << 23
#: Parts in which the strongest phrases of a language are picked first.
_PARTS = 64


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language.

    Words have A-Z in lower case and are separated by spaces and tabs; phrases do not cross punctuation or line
    ends. A phrase needs ``least`` occurrences ``a``. Cut in two, with ``l`` and ``r`` occurrences of the parts,
    it scores floor(1000000 * a * a / (l * r)), at its weakest cut. A phrase goes if a longer one that holds it is
    at least half as frequent. Returns ``lang``, ``rank`` (by score, then ``a``, then phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``. Null and empty texts hold no words; a null
    language is ``UNKNOWN``.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    chunks = cut_lineage(source.mapInArrow(_chunks, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n")))
    words = cut_lineage(_counted(chunks, 1, None))
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    pairs = cut_lineage(_counted(chunks, 2, _bitmap(words, 1)).where(F.col("a") >= least))
    triples = cut_lineage(_counted(chunks, 3, _bitmap(pairs, 2)).where(F.col("a") >= least))

    word = F.split("phrase", " ")
    two = pairs.select("*", word[0].alias("w1"), word[1].alias("w2"))
    three = triples.select("*", word[0].alias("w1"), F.concat_ws(" ", word[0], word[1]).alias("p1"), F.concat_ws(" ", word[1], word[2]).alias("p2"), word[2].alias("w3"))
    inside = three.select("lang", "a", F.explode(F.array("p1", "p2")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    two = two.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 2 < F.col("a"), F.lit(True)))
    two = _with_count(_with_count(two, words, "w1", "l"), words, "w2", "r").withColumn("score", _score("l", "r"))
    for part, count, known in (("w1", "l1", words), ("p2", "r1", pairs), ("p1", "l2", pairs), ("w3", "r2", words)):
        three = _with_count(three, known, part, count)
    first, second = (F.struct(_score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2))
    three = three.withColumn("weakest", F.least(first, second)).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    scored = two.select(three.columns).unionByName(three)
    order, best = (F.desc("score"), F.desc("a"), "phrase"), scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    for group in (("lang", "part"), ("lang",)):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score(left: str, right: str) -> Column:
    """Exact for counts of up to 15 digits, whose products need more than 64 bits."""
    a, l, r = (f"cast({name} as decimal(15,0))" for name in ("a", left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({l} * {r})")


def _with_count(phrases: DataFrame, known: DataFrame, part: str, name: str) -> DataFrame:
    """``phrases`` with the number of occurrences of the words in column ``part``."""
    return phrases.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts, words and breaks joined by spaces. A text ends in two breaks, which its last chunk shares with none."""
    codes = WordCodes()
    for batch in batches:
        langs, chunks = [], []
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text"), strict=True):
            words = [*text.lower().translate(_BREAKS).replace(_BREAK, b" . ").split(), _BREAK, _BREAK]
            ends = np.flatnonzero(windows(codes.of(words), 2) % np.uint64(CHUNK_WORDS) == 0).tolist()
            found = [b" ".join(words[i:j]) for i, j in zip([0, *ends], [*(e + 2 for e in ends), len(words)], strict=True) if j - i > 2]
            chunks += found
            langs += [lang] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], ["lang", "chunk"])


def _counted(chunks: DataFrame, width: int, known: np.ndarray | None) -> DataFrame:
    """Occurrences ``a`` of each phrase of ``width`` words, without those whose shorter parts are not ``known``."""
    shared = None if known is None else chunks.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bitmap = WordCodes(), None if shared is None else shared.value
        for table in _joined(batches):
            langs = table["lang"].combine_chunks().dictionary_encode()
            found = _phrases(table["chunk"].to_pylist(), langs.indices.to_numpy(), table["n"].to_numpy(), width, codes, bitmap)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(found[0])), pa.array(found[1], pa.binary()).cast(pa.string()), pa.array(found[2])], ["lang", "phrase", "a"])

    return chunks.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``_BYTES``, so that more of their phrases are alike."""
    some, held = [], 0
    for batch in batches:
        some.append(batch)
        held += batch.nbytes
        if held >= _BYTES:
            yield pa.Table.from_batches(some)
            some, held = [], 0
    if some:
        yield pa.Table.from_batches(some)


def _phrases(chunks: list[bytes], langs: np.ndarray, times: np.ndarray, width: int, codes: WordCodes, known: np.ndarray | None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Language, text and number of each distinct phrase that begins in the chunks before their shared words."""
    words = b" ".join(chunks).split(b" ") if chunks else []
    sizes = np.array([c.count(b" ") + 1 for c in chunks], np.int64)
    code = codes.of(words)
    word = code != codes[_BREAK]
    begins = word & (np.arange(len(words)) < np.repeat(np.cumsum(sizes), sizes) - (LONGEST - 1))
    for i in range(1, width):
        begins[:-i] &= word[i:]
    if known is not None and chunks:
        common = in_bitmap(known, windows(code, width - 1))
        begins[: common.size - 1] &= common[:-1] & common[1:]
    at, row = np.flatnonzero(begins), np.repeat(np.arange(len(chunks)), sizes)[begins]
    keys = mix(windows_at(code, at, width) ^ langs[row].astype(np.uint64))
    _, first, same = np.unique(keys, return_index=True, return_inverse=True)
    found = [b" ".join(words[i : i + width]) for i in at[first].tolist()] if width > 1 else [words[i] for i in at[first].tolist()]
    return langs[row[first]], found, np.bincount(same, times[row], first.size).astype(np.int64)


def _bitmap(known: DataFrame, width: int) -> np.ndarray:
    """A bitmap of phrases of ``width`` words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            words = codes.of([w for phrase in texts(batch, "phrase") for w in phrase.split(b" ")])
            found = windows_at(words, np.arange(0, words.size, width), width)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["code"])

    return code_bitmap(known.select("phrase").mapInArrow(code, "code long"))
