"""Groups of near-duplicates against comparing all pairs. All texts are made up for the tests."""

from itertools import combinations

import numpy as np

from clickstar.llm.components import connected_components
from clickstar.llm.near_duplicates import near_duplicates


def smallest_reachable(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_random_links(spark):
    draw = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [tuple(map(int, p)) for p in draw.integers(200, 260, (40, 2))]
    found = connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    want = smallest_reachable({n for a, b in links if a != b for n in (a, b)}, links)
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def shingles(text: str | None, width: int) -> set:
    found = (text or "").lower().split()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_groups_equal_those_of_all_pairs(spark):
    """One template with more or fewer words changed gives similarities on both sides of the threshold, in large buckets."""
    draw = np.random.default_rng(6)
    template = [f"w{i}" for i in range(120)]
    rows = [(900, None), (901, ""), (902, "One two"), (903, "one TWO"), (904, "one two three")]
    for i in range(60):
        own = list(template)
        for at in draw.integers(0, 120, int(draw.integers(0, 9))):
            own[at] = f"x{draw.integers(0, 50)}"
        rows.append((i, " ".join(own)))
    sets = {i: shingles(t, 3) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
