"""Words and word windows as 64-bit codes, for vectorised work inside tasks.

Words are runs of anything but ASCII white space. ``bytes.lower`` and ``bytes.split`` follow exactly
that rule on UTF-8 text, so a text is handled as its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 26
MEMO_WORDS = 300_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


class WordCodes(dict):
    """Codes of words by lookup. The memo is emptied when full, which changes no code."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of a code over the whole code, one to one."""
    codes = (codes ^ (codes >> _HALF)) * _ODD
    return codes ^ (codes >> _HALF)


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of each run of ``width`` words; a shorter text is one run, an empty one none."""
    if not codes.size:
        return codes
    width = min(width, codes.size)
    out = np.full(codes.size - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out ^ codes[i : i + out.size])
    return out


def windows_at(codes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The codes that ``windows`` gives the runs of ``width`` words from the places ``at``."""
    out = np.full(at.size, width, np.uint64)
    for i in range(width):
        out = mix(out ^ codes[at + i])
    return out


def pieces(items: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """Texts in lists that end once they hold ``size`` bytes."""
    some, held = [], 0
    for item in items:
        some.append(item)
        held += len(item)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The column's texts as UTF-8, a null as the empty text."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def code_bitmap(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every code in the only column of ``codes`` has its bit set."""
    bit = F.shiftrightunsigned(codes.columns[0], 64 - BITMAP_BITS)
    filled = codes.groupBy(F.shiftright(bit, 13).alias("part")).agg(F.collect_set(bit.bitwiseAND(8191).cast("int")).alias("bits"))
    bits = np.zeros(1 << BITMAP_BITS, bool)
    for row in filled.toLocalIterator():
        bits[(row.part << 13) + np.array(row.bits)] = True
    return np.packbits(bits)


def in_bitmap(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes may be among those of the bitmap; no code that is among them is missed."""
    bit = codes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 != 0
