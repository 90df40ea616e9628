"""Encoding and pairing happen where the rows are: nothing is grouped, sorted or built as objects afterwards."""

import numpy as np
import pyarrow as pa

from quarry.functions.vectors import _dense, _dense_lists
from quarry.operators.embedding import hash_embed
from quarry.operators.knn import VectorColumn, positive_pairs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sparse_vectors_need_no_grouping(spark):
    rows = spark.createDataFrame([("a", 0, "one two two"), ("a", 1, None), ("b", 0, "")], "id string, chunk_no int, passage string")
    found = hash_embed(rows, ["id", "chunk_no"], "passage")
    assert not any(step in _plan(found) for step in ("Exchange", "Aggregate", "Sort", "Window"))
    assert sorted(round(r.weight**2, 6) for r in found.collect()) == [0.2, 0.8]


def test_pairs_are_whole_where_they_are_found(spark):
    corpus = spark.createDataFrame([("a", 0, [2]), ("b", 0, [4]), ("a", 1, [2, 4])], "id string, chunk_no int, codes array<int>")
    queries = spark.createDataFrame([(1, [2])], "query_id long, codes array<int>")
    vec = VectorColumn("codes", 8, codes=True)
    pairs = positive_pairs(spark, corpus, queries, doc_key="id", chunk_key="chunk_no", corpus_vec=vec, query_vec=vec)
    assert "Aggregate" not in _plan(pairs)
    assert [tuple(r) for r in pairs.collect()] == [(1, "a", 1.0, 0, 2)]


def test_dense_vectors_lie_in_one_piece():
    found = _dense(pa.array([[9], [2, 2, 5], None, []], pa.list_(pa.int32())).slice(1), 4)
    assert found.null_count == 1 and found[1].as_py() is None
    assert np.allclose(found[0].as_py(), [0, 2 / 5**0.5, -1 / 5**0.5, 0]) and found[2].as_py() == [0, 0, 0, 0]


def test_vectors_of_many_documents_are_handed_back_in_small_pieces():
    codes = pa.array([[[2], [4, 4]], None, []] * 400, pa.list_(pa.list_(pa.int32())))
    found = list(_dense_lists(iter([codes]), 4))
    assert max(map(len, found)) <= 500
    assert [row for piece in found for row in piece.to_pylist()] == [[[0, 1, 0, 0], [0, 0, 1, 0]], None, []] * 400
