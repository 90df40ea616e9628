"""Finding the documents nearest to a query, block by block, against comparing everything."""

import numpy as np
import pandas as pd
import pytest

from quarry.functions.vectors import normalise_rows
from quarry.operators.knn import VectorColumn, _Asked, _Best, _candidates, _nearest


def _made_up(rng, rows, used, dims=96):
    """Made-up word counts: a few of the numbers are not zero."""
    counts = np.zeros((rows, dims))
    for row in counts:
        row[rng.choice(dims, used, replace=False)] = rng.integers(1, 4, used) * rng.choice([-1, 1], used)
    return normalise_rows(counts)


@pytest.mark.parametrize("used", [4, 60])
def test_blocks_give_the_best_documents_of_all(used):
    rng = np.random.default_rng(5)
    corpus, asked = _made_up(rng, 3_000, 30), _made_up(rng, 50, used)
    corpus[500:1_500] = corpus[7]  # a large group of equal texts
    asked[3], asked[4] = 0, corpus[7]
    keys, docs = np.arange(50) + 100, np.arange(1_500)
    find, best, scored = _nearest(3, True, False), _Best(keys, 3, "score"), []
    for a in range(0, 3_000, 600):
        found = find(docs[a // 2 : a // 2 + 300], np.arange(0, 600, 2), None, corpus[a : a + 600].copy(), keys, asked, best.floor)
        scored.append(len(found))
        best.add(found)
    scores = np.round(corpus @ asked.T, 6).reshape(1_500, 2, 50).max(axis=1)
    want = [(100 + q, d, scores[d, q]) for q in range(50) for d in np.lexsort((docs, -scores[:, q]))[:3]]
    got = best.merge().sort_values("q", kind="stable")
    assert [(q, d) for q, d, _ in want] == list(zip(got["q"], got["doc"], strict=True))
    assert np.allclose([s for *_, s in want], got["score"], atol=1e-6)
    assert max(scored) < 50 * 300 / 5  # most documents are passed over


def test_a_document_met_twice_counts_once():
    best = _Best(np.array([1]), 2, "score")
    for doc, score in ((5, 0.9), (5, 0.9), (6, 0.4)):
        best.add(pd.DataFrame({"q": [1], "doc": [doc], "score": [score]}))
    assert best.merge()["doc"].tolist() == [5, 6] and best.floor.tolist() == [0.4]


def test_a_query_of_one_much_repeated_word_finds_its_text():
    counts = np.eye(6, 96)
    counts[5, :2] = 1, 20
    rows = normalise_rows(counts)
    found = _nearest(1, True, False)(np.arange(6), np.arange(6), None, rows, np.array([9]), rows[5:], np.full(1, -np.inf))
    assert found.values.tolist() == [[9, 5, 1.0]]


def test_queries_share_the_sums_of_their_common_words():
    asked = np.zeros((100, 96))
    asked[:, :4] = 1
    asked[np.arange(100), 4 + np.arange(100) % 90] = -1
    wanted = _Asked(normalise_rows(asked))
    assert len(wanted.sums) == 100 and sum(len(steps) for *_, steps in wanted.sums) == 4 + 90


def test_tasks_share_the_shortlist_and_lose_none_of_it(spark):
    rng = np.random.default_rng(5)
    vectors = normalise_rows(rng.normal(size=(2_000, 8)))  # made up
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    vec, pieces = VectorColumn("v", 8), -(-3 * spark.sparkContext.defaultParallelism // 6)
    lists = _candidates(corpus, corpus.where("vec_id < 20"), "vec_id", None, "vec_id", vec, vec, 3, True, 200).where("nears is not null").collect()
    assert max(len(r.nears) for r in lists) <= 200 / pieces + 4 * (200 / pieces) ** 0.5 + 1
    for q in range(20):
        others = np.sort(np.delete(vectors @ vectors[q], q))[::-1]
        assert np.allclose(sorted((x for r in lists if r.q == q for x in r.nears), reverse=True)[:200], others[:200], atol=1e-5)
