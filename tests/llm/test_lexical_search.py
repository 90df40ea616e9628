import math
import random
from collections import Counter

from made_up import documents, empty, plain_words, table
import numpy as np
import pytest

from quarry.llm import lexical_search
from quarry.llm.lexical_search import ranked_documents

ITEMS = "item_id long, text string"


def ranked(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(i, Counter(plain_words(text))) for i, text, _ in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, total = len(counts), sum(size for _, _, size in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, size in counts:
            m = 25 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in plain_words(text) if t in c)
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out)


@pytest.mark.parametrize("leaf", [1, 64])
def test_equals_scoring_every_document(spark, leaf):
    r, docs = random.Random(leaf), documents(leaf, 150)
    docs += [(30_000 + k, docs[3][1], "a") for k in range(40)]  # ties among copies
    items = [(k, " ".join(r.choices((r.choice(docs)[1] or "no").split(), k=r.randint(1, 30)))) for k in range(25)]
    items += [(100, None), (101, ""), (102, "wordsthatnobodyuses"), (103, docs[3][1]), (104, "loop LOOP loop")]
    found = ranked_documents(table(spark, docs), spark.createDataFrame(items, ITEMS).repartition(3), leaf=leaf)
    assert sorted(tuple(row) for row in found.collect()) == ranked(docs, items)


def test_branches_are_left_out():
    """Of documents that hold a rare term, common ones aside, only the branch with the rare term is opened."""
    r = np.random.default_rng(3)
    doc = np.repeat(np.arange(5_000), 3)
    term = np.concatenate([[0, 1 + d % 20, 21 + d // 20] for d in range(5_000)])
    index = lexical_search.tree(doc, term, r.integers(1, 4, len(doc)), np.full(5_000, 100), 300)
    opened, add = [], np.add.reduceat

    class Counted:
        reduceat = staticmethod(lambda *a: opened.append(len(a[1])) or add(*a))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search.np, "add", Counted)
        best = lexical_search.search(index, np.array([0, 7]), np.array([1, 5_000]), [], [(True, d) for d in range(5_000)], 10)
    assert {d % 20 for _, (_, d) in best} == {6} and sum(opened) < 1_000


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "x")], ITEMS)
    docs = [(5, "one", "a"), (5, "one", "a"), (None, "one", "a"), (None, "one", "a"), (6, "x y", "a")]
    found = [(row.item_id, row["rank"], row.doc_id) for row in ranked_documents(table(spark, docs), items).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, None), (1, 2, None), (1, 3, 5), (1, 4, 5), (None, 1, 6)], key=str)
    assert ranked_documents(empty(spark), items).count() == 0
    assert ranked_documents(table(spark, docs), items.where("false")).count() == 0
