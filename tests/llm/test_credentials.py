"""Random strings of many alphabets. All keys are made up for the tests."""

import random
import re

from clickstar.llm.credentials import find_credentials

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def test_keys_of_any_alphabet_are_found_and_words_are_not(spark):
    pick = random.Random(7)
    key = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    keys = [
        key(LOWER + DIGITS, 32), key(LOWER + "234567", 32), "key-" + key(LOWER + DIGITS, 28), key(LOWER + LOWER.upper(), 40),
        "-".join(key("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)), f"xoxb-{key(DIGITS, 11)}-{key(LOWER + DIGITS, 24)}",
    ]
    slugs = ["the-weather-in-the-northern-mountains", "counterrevolutionaries", "usr/local/share/documentation/readme", "-" * 40, "=" * 30, "top-10-places-to-see-in-the-winter"]
    rows = [(i, f"see {s} here") for i, s in enumerate(keys + slugs * 20)]
    found = {r.doc_id for r in find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()}
    assert found == set(range(len(keys)))


def plain(text: str) -> list[tuple]:
    """The known forms by Python's own matcher."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_equal_a_plain_search(spark):
    pick = random.Random(3)
    parts = ["token", "Secret", "api_key", "=", ": ", '"', " ", "é", "AKIA", "ABCDEF12", "0123abcd", "fedcba98", "x.y-z", "\n", "\x01", "password"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(300)] + [None, "", "password: token:abcdefghijkl"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)] + [(0, texts[0], "r")], "doc_id long, text string, row string")
    found = find_credentials(docs).collect()
    assert len(found) == len(texts) + 1 and all([tuple(s) for s in r.known] == plain(texts[r.doc_id] or "") for r in found)
    for r in found:
        assert all(a.end <= b.start or b.end <= a.start for a in r.spans if a.kind == "random" for b in r.known)
    assert find_credentials(docs.limit(0)).count() == 0


def test_long_texts_are_searched_whole(spark):
    """A string with very many hyphens, and many hashes in one text."""
    hashes = " ".join(f"{i:032x}" for i in range(1000))
    docs = spark.createDataFrame([(1, "ab-" * 20_000), (2, hashes)], "doc_id long, text string")
    found = {r.doc_id: r.known for r in find_credentials(docs).collect()}
    assert len(found[2]) == 1000 and found[2][-1].end == len(hashes) and found[1] == []
