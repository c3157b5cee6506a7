"""Find benchmark questions inside documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import MEMO_WORDS, code_bitmap, in_bitmap, pieces, texts, windows_at
from clickstar.session import cut_lineage

WIDTH = 5
#: Words of a window that must not be placeholders.
LITERAL_WORDS = 3
#: A window with too many placeholders grows up to this width until it has its literal words.
LONGEST = 20
#: Words that count as a unit after a number.
UNITS = frozenset((
    b"mm cm m km inch inches feet foot yards miles g kg mg ounces pounds lb tons ml l litres liters gallons "
    b"seconds minutes hours days weeks months years euros dollars cents percent degrees apples metres meters"
).split())
#: Text that a task takes at a time.
_BYTES = 1 << 17
_CAPITAL, _STOP, _NUMBER, _UNIT, _FLAGS = (np.uint64(x) for x in (1, 2, 4, 8, 15))
_NUMBER_CODE, _NAME_CODE, _UNIT_CODE = (np.uint64(16 * x) for x in (1, 2, 3))
_EDGES = re.compile(rb"^[^0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+$")
_DIGITS = re.compile(rb"[+-]?[0-9]+(?:[.,:/][0-9]+)*")
_WINDOWS = "id long, place int, window long, kind int, slots array<string>"
#: Kinds of windows: as a template, as one in which words that begin a sentence are names too, and word for word.
_TEMPLATE, _OPENED, _VERBATIM = range(3)


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", percent: int = 80,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Texts become templates: numbers, names (capitalised inside a sentence) and units after numbers turn
    into typed placeholders, other words are compared without case and outer punctuation. A document
    contains an item if it holds ``percent`` of the item's distinct five-word windows. Windows count only
    where the placeholders are filled consistently: what is one value in the item is one value in the
    copy. Names also match as ordinary words, for copies with changed case, and a capitalised word that
    begins a sentence may be a name. Windows full of placeholders are longer, up to ``LONGEST`` words; an item
    that has too few other words even so is compared word for word.

    Returns id, item id, ``n_windows`` of the item and ``n_found``, one row per pair. Null and empty texts
    contain nothing and are contained nowhere; an item of fewer than five words matches only a document
    that is as short. Rows that repeat an id count as one document.
    """
    known = _template_windows(items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")), None)
    known = cut_lineage(known.groupBy("id", "window").agg(F.min_by(F.struct("place", "kind", "slots"), F.struct("place", "kind")).alias("w")).select("id", "window", "w.*"))
    templates = known.where(F.col("kind") != _VERBATIM).select("id", "place").distinct()
    bare = known.join(templates.select("id").distinct(), "id", "left_anti")
    known = cut_lineage(known.join(templates, ["id", "place"], "left_semi").unionByName(bare))
    total = known.groupBy("id").agg(F.countDistinct("place").alias("n_windows"))
    found = _template_windows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), code_bitmap(known.select("window")))

    d, i = found.alias("d"), known.alias("i")
    hits = d.join(i, "window").select(
        F.col("d.id").alias("doc"), F.col("i.id").alias("item"), F.col("i.place").alias("place"),
        F.expr("d.place - i.place").alias("shift"), F.greatest("d.kind", "i.kind").alias("kind"), F.arrays_zip(F.col("i.slots").alias("of"), F.col("d.slots").alias("by")).alias("slots"),
    )
    hits, copy = cut_lineage(hits), ["doc", "item", "shift"]
    filled = hits.select(*copy, "kind", F.explode("slots").alias("s")).groupBy(*copy, "s.of").agg(
        F.count_distinct("s.by").alias("n"), F.count_distinct(F.when(F.col("kind") == _TEMPLATE, F.col("s.by"))).alias("n_sure")
    ).where("n > 1")
    # An ordinary word that begins two sentences may be replaced in one; that costs only the windows that took it for a name.
    mixed = filled.groupBy(*copy).agg(F.max(F.expr("n_sure > 1 or of rlike '^[0-9]'")).alias("wrong"), F.collect_set("of").alias("mixed"))
    unsure = (F.col("kind") == _OPENED) & F.arrays_overlap("slots.of", "mixed")
    return (
        hits.join(mixed, copy, "left").where(F.col("mixed").isNull() | ~(F.col("wrong") | unsure)).groupBy("doc", "item").agg(F.countDistinct("place").alias("n_found"))
        .join(total.withColumnRenamed("id", "item"), "item").where(F.col("n_found") * 100 >= F.col("n_windows") * percent)
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "n_windows", "n_found")
    )


def _template_windows(source: DataFrame, known: np.ndarray | None) -> DataFrame:
    """Distinct template windows with their place and slot values; with ``known``, those it may hold."""
    shared = None if known is None else source.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Templates()
        bitmap = None if shared is None else shared.value
        for batch in batches:
            keys, rows, at = batch.column("id").to_pylist(), [], 0
            for some in pieces(texts(batch, "text"), _BYTES):
                rows += [(keys[at + text], *w) for text, *w in memo.windows(some, bitmap)]
                at += len(some)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "place", "window", "kind", "slots"])

    return source.mapInArrow(find, _WINDOWS)


class _Templates(dict):
    """Codes of words whose low bits say what a word may stand for; 0 for mere punctuation."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        bare = word if word.isalpha() else _EDGES.sub(b"", word)
        text = bare.decode("utf-8", "replace")
        code = xxhash.xxh64_intdigest(text.lower()) & ~15 if bare else 0
        if bare and not bare.isalpha() and _DIGITS.fullmatch(bare):
            code |= 4
        elif bare:
            code |= text[:1].isupper() | (bare.lower() in UNITS) << 3
        self[word] = code = code | (word[-1:] in b".!?:") << 1 if code else 0
        return code

    def windows(self, batch: list[bytes], bitmap: np.ndarray | None) -> Iterator[tuple]:
        """Number of the text, place, code, kind and slot values of each template window of several texts."""
        split = [text.split() for text in batch]
        words = list(chain.from_iterable(split))
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        real = np.flatnonzero(codes)
        codes, text = codes[real], np.repeat(np.arange(len(split)), [len(w) for w in split])[real]
        if not codes.size:
            return
        first = np.flatnonzero(np.diff(text, prepend=-1))
        size = np.diff(first, append=codes.size)
        before = np.concatenate([np.array([_STOP]), codes[:-1]])
        before[first] = _STOP
        unit = (codes & _UNIT != 0) & (before & _NUMBER != 0)
        number, capital = codes & _NUMBER != 0, codes & _CAPITAL != 0
        name = capital & (before & _STOP == 0)
        literal = codes & ~_FLAGS
        plain = np.where(unit, _UNIT_CODE, np.where(number, _NUMBER_CODE, literal))
        fixed = unit | number
        forms = (
            (_TEMPLATE, plain, fixed, None),
            (_TEMPLATE, np.where(name, _NAME_CODE, plain), fixed | name, name),
            (_OPENED, np.where(capital, _NAME_CODE, plain), fixed | capital, capital & ~name),
        )
        start, left = np.repeat(first, size), np.repeat(first + size, size) - np.arange(codes.size)
        none = np.zeros(codes.size, bool)
        for width in range(1, WIDTH + 1):
            at = np.flatnonzero(left >= width) if width == WIDTH else first[size == width]
            found = [(_VERBATIM, literal, none, at[_count(fixed, at, width) > 0], width)]
            for kind, template, slot, special in forms:
                full = _count(slot, at, width) > WIDTH - LITERAL_WORDS
                found.append((kind, template, slot, at[~full if special is None else ~full & (_count(special, at, width) > 0)], width))
                if width == WIDTH:
                    found += [(kind, template, slot, where, wider) for where, wider in _widened(at[full], slot, left)]
            for kind, template, slot, where, wide in found:
                keys = windows_at(template, where, wide)
                if bitmap is not None:
                    held = in_bitmap(bitmap, keys)
                    where, keys = where[held], keys[held]
                for i, key in zip(where.tolist(), keys.view(np.int64).tolist(), strict=True):
                    values = [words[real[j]] for j in range(i, i + wide) if slot[j]]
                    yield int(text[i]), i - int(start[i]), key, kind, [_EDGES.sub(b"", v).decode("utf-8", "replace").lower() for v in values]


def _widened(at: np.ndarray, slot: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The places whose windows have enough literal words at a larger width, with the least such width."""
    for width in range(WIDTH + 1, LONGEST + 1):
        at = at[left[at] >= width]
        if not at.size:
            return
        enough = width - _count(slot, at, width) >= LITERAL_WORDS
        yield at[enough], width
        at = at[~enough]


def _count(marks: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """How many of the ``width`` words from each place are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[at + width] - total[at]
