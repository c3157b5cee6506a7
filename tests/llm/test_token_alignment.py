"""Alignment of two tokenizers against a plain comparison of all token pairs. The texts are made up for the tests."""

import hashlib
import os
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickstar.llm import token_alignment
from clickstar.llm.token_alignment import align_tokenizers, merge_path, overlaps, packed_ids

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain(texts: dict) -> dict:
    """Per text what the library returns, from every pair of tokens."""
    byte_level, piece = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    found, counts = {}, Counter()
    for key, text in texts.items():
        whole, a, b = " " + (text or ""), [], []
        if text:
            encoded = byte_level.encode(whole, add_special_tokens=False)
            names = [piece.id_to_piece(i) for i in piece.encode(text)]
            b = [(i, bytes([int(n[3:5], 16)]) if piece.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(piece.encode(text), names, strict=True)]
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [x for x in range(256) if x not in shown]
            a = [(i, bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            if b"".join(t for _, t in b) != whole.encode() or b"".join(t for _, t in a) != whole.encode():
                a, b = [], []
        spans = _spans([t for _, t in a]), _spans([t for _, t in b])
        links = [(x[0], y[0]) for x, (s, e) in zip(a, spans[0], strict=True) for y, (u, v) in zip(b, spans[1], strict=True) if s < v and u < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(t[0]) for t, (_, e) in zip(x, at, strict=True) if low < e <= high) for x, at in ((a, spans[0]), (b, spans[1]))) for low, high in zip([0, *cuts], cuts, strict=False)]
        counts.update(links)
        found[key] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return {k: (a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), h) for k, (a, b, g, links, h) in found.items()}


@pytest.mark.parametrize("share", [1e-6, 0.01, 2.0])
def test_alignment_equals_a_comparison_of_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "SHIPPED_SHARE", share)
    monkeypatch.setattr(token_alignment, "_BYTES", 300)
    draw = np.random.default_rng(4)
    letters = list("abcdefghin  \n\t.,'éß中\U0001f600́\x00 12")
    texts = {i: "".join(draw.choice(letters, draw.integers(1, 120))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "Extraordinary <|endoftext|> </s> <0x41>", 103: "a ▁ b", 104: " leading  spaces ", 105: "the " * 300, 106: "the " * 300, 107: "x" * 700}
    docs = spark.createDataFrame([(t, k, 0, "r") for k, t in texts.items()], "text string, doc_id long, n_a int, row string")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *FILES).collect()}
    assert found == plain(texts)
    assert found[103] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(piece):
    draw = np.random.default_rng(piece)
    for _ in range(50):
        a, b = (np.append(np.flatnonzero(draw.random(60) < p), 60) for p in draw.random(2))
        links = {(i, j) for i, (s, e) in enumerate(zip([0, *a + 1], a + 1, strict=False)) for j, (u, v) in enumerate(zip([0, *b + 1], b + 1, strict=False)) if s < v and u < e}
        got_a, got_b, common = overlaps(a, b, piece)
        assert len(got_a) == len(links) and set(zip(got_a.tolist(), got_b.tolist(), strict=True)) == links
        assert b[common].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        every = np.arange(len(merged) + 1)
        assert merge_path(a, b, every).tolist() == [sum(1 - side for _, side in merged[:d]) for d in every]


def test_an_empty_table_has_no_alignment(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_tokenising_many_texts_holds_few_ids_at_a_time():
    files, kinds = (Path(FILES[0]).read_text(encoding="utf-8"), Path(FILES[1]).read_bytes()), (np.dtype("u2"), np.dtype("u2"))
    batch = lambda n: pa.RecordBatch.from_pydict({"id": list(range(n)), "text": ["zqx vbk 12 " * 100] * n})
    list(packed_ids([batch(1)], files, kinds))
    many = batch(500)
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in packed_ids([many], files, kinds))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 500
    assert peak < 10 * many.nbytes
