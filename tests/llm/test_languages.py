"""Languages of texts. All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import languages
from clickstar.llm.languages import UNKNOWN, identify_languages

SYLLABLES = {"aa": ["lo", "mi", "ra", "tu", "né"], "bb": ["sch", "ker", "ung", "ost", "ble"], None: ["lo", "ung"]}
SCHEMA = "doc_id long, text string, lang string, source string, score string, held_out string"


def text(lang, seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang], 2)) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    langs = ["aa", "bb"]
    rows = [(i, text(langs[i % 2], i, 1 + i % 90), langs[i % 2], "s", "x", "y") for i in range(200)]
    rows += [(1000, text("aa", 1, 30_000), None, "s", None, None), (1001, None, "aa", None, None, None), (1002, "", "aa", None, None, None), (1003, "12 + 7!", "bb", None, None, None)]
    rows += [rows[7], rows[7]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = identify_languages(docs, F.col("doc_id") % 4 >= 2).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "held_out", "lang_pred", "score"}
    got = {r.doc_id: r for r in found}
    assert np.mean([got[i].lang_pred == langs[i % 2] for i in range(200) if i % 4 >= 2]) > 0.95
    assert got[1000].lang_pred == "aa" and 0.9 < got[1000].score <= 1
    assert {(got[i].lang_pred, got[i].score) for i in (1001, 1002, 1003)} == {(UNKNOWN, 0.0)}


def test_without_known_languages_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, None, None)], SCHEMA)
    assert [r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()] == [UNKNOWN]
    assert identify_languages(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("part", range(5))
def test_slopes_match_small_changes_of_the_weights(part):
    draw = np.random.default_rng(part)
    weights = [draw.normal(0, 0.3, s) for s in ((3, 2, 257, 16), (2, 2, 16, 16), (2, 16, 16), (2, 16, 3), (3,))]
    rows, wanted = draw.integers(97, 105, (5, 12)), np.array([0, 1, 2, 1, 0])
    rows[0, 8:] = 256

    def loss() -> float:
        chance = languages._read(weights, rows)[:, np.arange(5), wanted]
        return float(-np.log(chance)[rows.T != 256].mean())

    slope = languages._slopes(weights, rows, wanted)[part]
    at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
    weights[part][at] += 1e-2
    above = loss()
    weights[part][at] -= 2e-2
    assert (above - loss()) / 2e-2 == pytest.approx(slope[at], rel=0.02)
