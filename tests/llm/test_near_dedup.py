import itertools
import random

from made_up import documents, empty, low, table, tokens
import numpy as np
import pytest

from quarry.llm.components import components
from quarry.llm.near_dedup import COLLISION, near_duplicates, sketch, without_near_duplicates


def shingles(text, length):
    words = tokens(low(text))
    return {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set())


def grouped(rows, length, percent):
    """Smallest doc_id reachable over all pairs that are alike."""
    sets, root = {i: shingles(text, length) for i, text, _ in rows}, {i: i for i, _, _ in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low_, high = sorted((root[a], root[b]))
            root = {i: low_ if r == high else r for i, r in root.items()}
    return sorted((i, len(sets[i]), root[i], root[i] == i) for i in sets)


@pytest.mark.parametrize(("seed", "length"), [(1, 2), (2, 5)])
def test_equals_comparing_all_pairs(spark, seed, length):
    r, rows = random.Random(seed), documents(seed)
    first = [f"w{r.randrange(500)}" for _ in range(120)]
    for k in range(60):  # a large group, in which some are alike to a few others only
        text = list(first)
        for _ in range(r.randint(1, 14)):
            text[r.randrange(120)] = f"new{r.randrange(40)}"
        rows.append((20_000 + k, " ".join(text), "a"))
        if k % 3 == 0:
            first[r.randrange(120)] = "moved"
    found = near_duplicates(table(spark, rows), length).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == grouped(rows, length, 80)


def test_keeps_one_of_each_group(spark):
    rows = documents()
    left = without_near_duplicates(table(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == [i for i, _, _, kept in grouped(rows, 5, 80) if kept]
    assert left.columns[-1] == "Kept"
    assert near_duplicates(empty(spark)).count() == 0


def test_rows_without_or_with_the_same_doc_id(spark):
    say = lambda *change: " ".join({**{k: f"w{k}" for k in range(60)}, **dict(change)}.values())
    rows = [(None, say(), "a"), (1, say(), "a"), (2, say(), "a"), (3, say((59, "x")), "a"), (None, "alone here", "a"), (None, "alone  here", "a")]
    found = near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.n_shingles > 1) == [(0, 1, False), (1, 1, True), (2, 1, False), (3, 1, False)]
    assert [(r.component_id, r.kept) for r in found if r.n_shingles == 1] == [(None, True)] * 2
    left = without_near_duplicates(table(spark, rows)).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1]

    other = " ".join(f"v{k}" for k in range(60))
    rows = [(4, say(), "a"), (5, other, "a"), (5, say((0, "x")), "a"), (6, other + " end", "a")]
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(table(spark, rows)).collect()) == [(4, 4), (5, 4), (5, 5), (6, 5)]
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(table(spark, rows)).collect()) == sorted((i, text) for i, text, _ in rows[:2])


def test_small_sets_are_never_missed(spark):
    """Pairs that are exactly 0.8 alike, each of 5 words of which one differs at most."""
    rows = []
    for k in range(4_000):
        nine = [f"{k}_{w}" for w in range(9)]
        rows += [(2 * k, " ".join(nine), "a"), (2 * k + 1, " ".join(nine[:8] + ["common"]), "a")]
    found = near_duplicates(table(spark, rows), length=1)
    assert found.where("component_id = doc_id - doc_id % 2").count() == 8_000


@pytest.mark.parametrize("n", [5, 60, 3000])
def test_sketches_estimate_similarity(n):
    r, errors = np.random.default_rng(n), []
    for _ in range(40):
        every = r.integers(0, 2**64, n * 6 // 5, dtype=np.uint64)
        a, b = np.sort(every[:n]), np.sort(every[n // 5 :])
        errors.append(((sketch(a) == sketch(b)).mean() - COLLISION) / (1 - COLLISION) - len(np.intersect1d(a, b)) / len(every))
    assert abs(np.mean(errors)) < 0.05 and np.max(np.abs(errors)) < (0.16 if n > 5 else 0.5)


def test_components_of_chains_stars_and_circles(spark):
    links = [(k, k + 1) for k in range(100, 130)] + [(7, k) for k in range(8, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60), (3, 39), (39, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 131)}, **{k: 3 for k in range(7, 40)}, 51: 50, 52: 50}
