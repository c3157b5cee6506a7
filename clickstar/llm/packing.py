"""Harmonic packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstar.llm.words import texts

MEMO_WORDS = 1_400_000
_TEXTS = 256
_ROWS = 4096
#: ASCII marks that may follow a word, as one piece. "<" may open a special token.
_MARKS = b"!\"#$%&'()*+,-./:;=>?@[\\]^_`{|}~"
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-į]+")
_PACKED = pa.schema({
    "id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
})


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, close it with ``end_id`` and pack all into sequences of ``capacity`` ids.

    Documents of ``capacity`` ids and more fill whole sequences first. What is left of a document, of
    length n, belongs to the class k = capacity // n, whose sequences take exactly k such pieces. The
    gap that remains is filled with ids cut from documents held back for this. Each task packs on its
    own, with no shuffle. Its unfinished sequences are joined and cut anew at the end; the last ids go
    into sequences whose length is a power of two, so nothing is padded.

    Returns one row per piece: the id, ``start`` (ids of the document before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is just ``end_id``. ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _tokenizer(definition), _Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(i, _TEXTS)
                for key, ids in zip(batch.column("id").to_pylist(), words.ids(list(texts(batch, "text"))), strict=True):
                    packer.add(key, ids + end)
                yield from packer.rows(_ROWS)
        packer.finish()
        yield from packer.rows(0)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


class _Packer:
    """Sequences of one task. A piece is (document, start, ids as bytes, ids in the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open = defaultdict(list)
        self.stock, self.stocked = [], 0
        self.done = []

    def add(self, key, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while total - at >= self.capacity:
            self.close([(key, at, ids[at * 4 : (at + self.capacity) * 4], total)])
            at += self.capacity
        if at == total:
            return
        piece = (key, at, ids[at * 4 :], total)
        if self.stocked < self.capacity:
            self.stock.append(piece)
            self.stocked += total - at
            return
        k = self.capacity // (total - at)
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            pieces = self.open.pop(k)
            self.close(pieces + self.take(self.capacity - sum(len(p[2]) // 4 for p in pieces)))

    def take(self, n: int) -> list[tuple]:
        """Cut ``n`` ids from the stock."""
        out = []
        self.stocked -= n
        while n:
            key, start, ids, total = self.stock.pop()
            out.append((key, start, ids[: n * 4], total))
            if len(ids) > n * 4:
                self.stock.append((key, start + n, ids[n * 4 :], total))
            n -= len(out[-1][2]) // 4
        return out

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.done.append((key, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> None:
        for pieces in self.open.values():
            self.stock += pieces
        self.stocked = sum(len(p[2]) // 4 for p in self.stock)
        while self.stocked >= self.capacity:
            self.close(self.take(self.capacity))
        while self.stocked:
            self.close(self.take(1 << self.stocked.bit_length() - 1))

    def rows(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.done) > least:
            columns = zip(*self.done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED, strict=True)], schema=_PACKED)
            self.done = []


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> _WordTokenizer:
    return _WordTokenizer(definition)


class _WordTokenizer:
    """Token ids of texts, word by word.

    For a tokenizer that drops white space and splits text by ``PIECES`` the ids of a text are those of
    its words in turn, so each word is tokenised once. The memo serves all tasks of a worker. Words with
    characters outside plain Latin text go to the tokenizer whole.
    """

    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    def ids(self, batch: list[bytes]) -> list[bytes]:
        split = [(text if b"<|" in text else text.lower()).split() for text in batch]
        new = set(filterfalse(self.words.__contains__, chain.from_iterable(split)))
        if len(self.words) + len(new) > MEMO_WORDS:
            self.words, new = {}, set().union(*split)
        self.learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def learn(self, new: set[bytes]) -> None:
        """Tokenise words. A piece is a word of its own, so the memo holds the ids of both."""
        single, cut, other = set(), {}, []
        for word in new:
            stem = word.rstrip(_MARKS)
            # ``isalpha`` of bytes is true for ASCII letters only.
            if stem.isalpha() and stem.islower():
                if len(stem) == len(word):
                    single.add(word)
                else:
                    cut[word] = [stem, word[len(stem) :]]
                continue
            text = word.decode("utf-8", "replace")
            if not _PLAIN.fullmatch(text) or "<|" in text:
                other.append((word, text))
            elif text.isalpha() and text.islower():
                single.add(word)
            else:
                cut[word] = [piece.encode() for piece in self.PIECES.findall(text.lower())]
        single.update(piece for pieces in cut.values() for piece in pieces if piece not in self.words)
        if unseen := list(single):
            # A piece that is also a word to be cut is its own only piece.
            ids = np.array(self.encode([b" ".join(unseen).decode()])[0], "<u4")
            raw, ends = ids.tobytes(), ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            self.words.update(zip(unseen, (raw[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        for word, pieces in cut.items():
            self.words[word] = b"".join(map(self.words.__getitem__, pieces))
        for (word, _), ids in zip(other, self.encode([text for _, text in other]), strict=True):
            self.words[word] = np.array(ids, "<u4").tobytes()

    def encode(self, batch: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
