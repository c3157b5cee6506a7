"""Collocations against a plain count over all texts. The texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from clickstar.llm import phrases
from clickstar.llm.phrases import mine_phrases

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def plain(rows, least: int, most: int) -> list[tuple]:
    """The same result, by counting every phrase of every text."""
    counts: dict = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + w]) for w in (1, 2, 3) for i in range(len(words) - w + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        kept = []
        for p, a in f.items():
            if len(p) == 1 or a < least or any(2 * n >= a and n >= least for q, n in f.items() if len(p) == 2 and len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk_words", [1, 4, 32])
def test_counts_equal_those_of_all_texts(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "_BYTES", 2000)
    draw = np.random.default_rng(3)
    words = ["a", "B", "c,", "D.e", "é", "É", "f!?", "g\t", "h\n", "\x0b", "\xa0i", "j"]
    rows = [(" ".join(draw.choice(words, draw.integers(0, 60), p=np.arange(12, 0, -1) / 78)), ["x", "y", None][i % 3]) for i in range(60)]
    rows += [rows[0]] * 12 + [("the same " * 500, "x"), (None, "x"), ("", None), (" . ", "z"), ("one", "z"), ("Long one", "y")]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "text string, lang string, a long, phrase string")
    found = mine_phrases(docs, least=3, most=25)
    assert found.columns == list(COLUMNS)
    assert sorted(map(tuple, found.collect())) == plain(rows, 3, 25)


def test_products_beyond_64_bits_are_exact(spark):
    a, l, r = 4_000_000_001, 4_000_000_003, 4_000_000_007
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score("l", "r").alias("s")).first()
    assert row.s == 1_000_000 * a * a // (l * r)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
