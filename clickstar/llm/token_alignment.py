"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

Both tokenizers cut the same bytes, so a text is two rising lists of token ends. Merging these lists gives every
overlap of a token of one with a token of the other, and the ends that both share cut the text into groups. The
lists of many texts are joined and merged along the merge path: a binary search on each diagonal finds where it
crosses the path, which divides the work into pieces of equal size, however long the single texts are. Each piece
is merged on its own; an end that two pieces share is settled from the last end before the piece.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import pieces, texts
from clickstar.session import cut_lineage, scratch_path

#: Pairs of ids with this share of all links travel to the tasks with their counts; the counts of rarer ones are joined.
SHIPPED_SHARE = 1 / 1_000_000
#: Token ends that are merged at a time.
PIECE = 1 << 15
#: Text that a task takes at a time.
_BYTES = 1 << 21
#: How byte-level tokenizers cut a text into words before they split these.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "▁"
_ALIGNED = "row long, id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare array<long>"


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece BPE file (B) in every text.

    A space is put before each text. Returns one row per row of ``docs``: the id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that overlap), ``n_best`` (links to the A id that the B id is linked to
    most in all texts), ``count_sum`` (over the links, how often all texts link their ids) and ``groups_sha256``, of
    the groups as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty text. Both files are read on the driver.
    """
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    (_, names_a), (_, names_b) = _byte_tokenizer(files[0]), _piece_tokenizer(files[1])
    sizes = np.array([len(x) for x in names_a]), np.array([len(x) for x in names_b])
    kinds = tuple(np.min_scalar_type(s.size) for s in sizes)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Block]]:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("a", "b"))
            start, held = 0, 0
            for i, ids in enumerate(a, 1):
                held += len(ids)
                if held >= _BYTES or i == len(a):
                    yield batch.slice(start, i - start), _Block(a[start:i], b[start:i], sizes, kinds)
                    start, held = i, 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(block.pairs, return_counts=True)], ["pair", "n"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(docs.sparkSession, "token-ids")
    source.mapInArrow(lambda b: packed_ids(b, files, kinds), "id long, a binary, b binary").withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.schema("id long, a binary, b binary, row long").parquet(path)

    counted = cut_lineage(tokens.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    other = F.pmod("pair", F.lit(sizes[1].size))
    most = counted.groupBy(other.alias("b")).agg(F.max("n").alias("most"))
    pairs = cut_lineage(counted.withColumn("b", other).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n") >= max(1, total * SHIPPED_SHARE)).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            figures, rare = block.figures(*shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), *map(pa.array, figures), pa.array(block.hashes(), pa.string()), pa.array(rare, pa.list_(pa.int64()))],
                ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"],
            )

    aligned = cut_lineage(tokens.mapInArrow(align, _ALIGNED))
    rest = aligned.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum"))
    return aligned.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        *((F.col(name) + F.coalesce(more, F.lit(0))).alias(name) for name, more in (("n_best", "more_best"), ("count_sum", "more_sum"))), "groups_sha256",
    )


def packed_ids(batches: Iterator[pa.RecordBatch], files: tuple[str, bytes], kinds: tuple[np.dtype, np.dtype]) -> Iterator[pa.RecordBatch]:
    """The columns ``id``, ``a`` and ``b``: ids of both tokenizers for each text, as arrays of these ``kinds``."""
    for batch in batches:
        at = 0
        for some in pieces(texts(batch, "text"), _BYTES):
            # Lists of ids take twenty times the memory of their bytes, so only one text's are held.
            packed = [[np.array(ids, kind).tobytes() for ids, kind in zip(found, kinds, strict=True)] for found in _token_ids(some, *files)]
            columns = [pa.array(c, pa.binary()) for c in zip(*packed, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(some)), *columns], ["id", "a", "b"])
            at += len(some)


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` values of the merged lists come from ``a``, for each diagonal ``d``; of equal values, those of ``a`` come first."""
    low, high = np.maximum(diagonals - b.size, 0), np.minimum(diagonals, a.size)
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = open_ & (a[np.minimum(middle, a.size - 1)] <= b[np.clip(diagonals - middle - 1, 0, b.size - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two lists of token ends over the same bytes, in pieces of ``piece`` ends.

    Returns the places in ``a`` and in ``b`` of each pair of tokens that overlap, and the places in ``b`` of ends
    that are in ``a`` too.
    """
    diagonals = np.append(np.arange(0, a.size + b.size, piece), a.size + b.size)
    from_a = merge_path(a, b, diagonals)
    links_a, links_b, common = [], [], []
    for i, i_end, j, j_end in zip(from_a, from_a[1:], diagonals - from_a, (diagonals - from_a)[1:], strict=False):
        own_a, own_b = a[i:i_end], b[j:j_end]
        links_a.append(np.arange(i, i_end))
        links_b.append(j + np.searchsorted(own_b, own_a))
        upto = i + np.searchsorted(own_a, own_b, "right")
        # The end before may lie in the last piece.
        both = (upto > 0) & (a[upto - 1] == own_b)
        links_a.append(upto[~both])
        links_b.append(j + np.flatnonzero(~both))
        common.append(j + np.flatnonzero(both))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(links_a or none), np.concatenate(links_b or none), np.concatenate(common or none)


class _Block:
    """Tokens of several texts, as one run of bytes. Every text ends where both lists have an end."""

    def __init__(self, a: list[bytes], b: list[bytes], sizes: tuple, kinds: tuple):
        self.ids = [np.frombuffer(b"".join(x), k).astype(np.int64) for x, k in zip((a, b), kinds, strict=True)]
        self.counts = [np.array([len(t) for t in x], np.int64) // k.itemsize for x, k in zip((a, b), kinds, strict=True)]
        ends = [np.cumsum(s[i]) for s, i in zip(sizes, self.ids, strict=True)]
        at_a, at_b, self.common = overlaps(*ends)
        self.common_a = np.searchsorted(ends[0], ends[1][self.common])
        self.pairs = self.ids[0][at_a] * sizes[1].size + self.ids[1][at_b]
        self.text = np.repeat(np.arange(len(a)), self.counts[0])
        self.link_text = self.text[at_a]

    def figures(self, known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per text its figures over the ``known`` pairs, and its other pairs."""
        texts_ = self.counts[0].size
        at = np.minimum(np.searchsorted(known, self.pairs), known.size - 1)
        found = known[at] == self.pairs if known.size else np.zeros(self.pairs.size, bool)
        sums = np.zeros(texts_, np.int64)
        np.add.at(sums, self.link_text[found], counts[at[found]])
        per_text = [np.bincount(x, minlength=texts_) for x in (self.text[self.common_a], self.link_text, self.link_text[found][best[at[found]]])]
        order = np.argsort(self.link_text[~found], kind="stable")
        rare = np.split(self.pairs[~found][order], np.cumsum(np.bincount(self.link_text[~found], minlength=texts_))[:-1])
        return [*self.counts, *per_text, sums], rare

    def hashes(self) -> list[str]:
        """SHA-256 of each text's groups."""
        starts = [np.append(0, c[:-1] + 1) if c.size else c for c in (self.common_a, self.common)]
        lengths = [c - s + 1 for c, s in zip((self.common_a, self.common), starts, strict=True)]
        # Each group is written as its A ids, then its B ids.
        place = [np.arange(self.ids[0].size) + np.repeat(starts[1], lengths[0]), np.arange(self.ids[1].size) + np.repeat(self.common_a + 1, lengths[1])]
        written = np.zeros(place[0].size + place[1].size, np.int64)
        for ids, at, last, mark in zip(self.ids, place, (self.common_a, self.common), (1, 2), strict=True):
            written[at] = ids * 3
            written[at[last]] += mark
        names, out, at = _Names(), [], 0
        for size in (self.counts[0] + self.counts[1]).tolist():
            text = "".join(map(names.__getitem__, written[at : at + size].tolist()))
            out.append(hashlib.sha256(text[:-1].encode()).hexdigest() if size else "")
            at += size
        return out


class _Names(dict):
    """Ids in decimal, with what follows them: a comma, or the end of the A or the B ids of a group."""

    def __missing__(self, code: int) -> str:
        name = self[code] = f"{code // 3}{',|;'[code % 3]}"
        return name


def _token_ids(some: list[bytes], byte_file: str, piece_file: bytes) -> Iterator[tuple[list[int], list[int]]]:
    """Ids of both tokenizers for each text, or none where one of them does not give the text back."""
    (encode_a, names_a), (encode_b, names_b) = _byte_tokenizer(byte_file), _piece_tokenizer(piece_file)
    for text in some:
        plain, whole = text.decode("utf-8", "replace"), b" " + text
        a, b = encode_a(" " + plain), encode_b(plain)
        same = text and b"".join(map(names_a.__getitem__, a)) == whole == b"".join(map(names_b.__getitem__, b))
        yield (a, b) if same else ([], [])


@functools.lru_cache(1)
def _byte_tokenizer(definition: str):
    """Encoder of a text, and the bytes of each id, of a byte-level BPE file. Strings of special tokens are ordinary text."""
    file = json.loads(definition)
    special = {t["id"] for t in file.get("added_tokens", ())}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    vocabulary = {id_: bytes(of[c] for c in token) for token, id_ in file["model"]["vocab"].items() if id_ not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks={token: id_ for id_, token in vocabulary.items()}, special_tokens={})
    return encoding.encode_ordinary, [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


@functools.lru_cache(1)
def _piece_tokenizer(model: bytes):
    """Encoder of a text, and the bytes of each id, of a SentencePiece file with byte pieces."""
    pieces_ = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [bytes([int(pieces_.id_to_piece(i)[1:-1], 16)]) if pieces_.is_byte(i) else pieces_.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(len(pieces_))]
    return pieces_.encode, names
