from collections import Counter, defaultdict

from made_up import documents, empty, table, tokens
import pytest

from quarry.llm.mixing import WEIGHTS, mixed, mixed_documents


def targets(sizes, share, repeats):
    """Share out by weight, cut what is too much, and share out the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(names)}
    out, left = {}, share * sum(sizes.values())
    while open_ := [s for s in names if s not in out]:
        level = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if level * weights[s] > repeats * sizes[s]]
        for s in over or open_:
            out[s] = repeats * sizes[s] if over else level * weights[s]
            left -= out[s] if over else 0
    return out


def test_each_source_comes_near_its_target(spark):
    rows = [(i, "w " * (i % 37), s) for i, s in enumerate((["a"] * 900 + ["b"] * 200 + ["B"] * 300 + [None] * 90 + ["c"] * 3) * 2)] + documents()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(tokens(text))
    expected, taken = targets(sizes, 1.5, 2), Counter()
    found = mixed(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert r.taken == r.times * r.size <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) < 400 for s in sizes)  # longest document: 200 words
    assert sorted(map(str, found)) == sorted(map(str, mixed(table(spark, rows).repartition(4)).collect()))


def test_taken_documents_repeat(spark):
    docs = table(spark, documents())
    times = Counter({r.doc_id: r.times for r in mixed(docs).collect() if r.times})
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    assert Counter(r.doc_id for r in rows.collect()) == times


def test_tables_without_words(spark):
    assert mixed(empty(spark)).count() == 0
    assert [r.taken for r in mixed(table(spark, [(1, None, None), (2, "", "a")])).collect()] == [0, 0]
