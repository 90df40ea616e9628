"""The hashed encoder and nearest-neighbour search, against plain Python and numpy."""

import hashlib
import math

import numpy as np
import regex
from pyspark.sql import functions as F

from quarry.functions.vectors import hash_vector
from quarry.operators import embedding
from quarry.operators.knn import VectorColumn, exact_top_k, shortlist_top_k, recall_against_exact
from quarry.plans import jobs, search

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def python_embed(text, dims=384):
    raw = [0.0] * dims
    for tok in TOKEN.findall(text or ""):
        h = hashlib.md5(tok.lower().encode("utf-8")).hexdigest()
        raw[int(h[:8], 16) % dims] += 1 if h[8] in "01234567" else -1
    n = math.sqrt(sum(w * w for w in raw))
    return [w / n if n else 0.0 for w in raw]


TEXTS = ["Hello world hello", "ÉCOLE école Straße 42", "", "!!!", "İstanbul ΣΟΦΙΑ", "a a b b c"]


def test_dense_vectors_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", hash_vector(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(TEXTS):
        assert np.allclose(got[i], python_embed(t), atol=1e-12), t


def test_sparse_rows_match_dense(spark):
    df = spark.createDataFrame([(str(i), 0, t) for i, t in enumerate(TEXTS)], "id string, chunk_no int, passage string")
    rows = embedding.hash_embed(df, ["id", "chunk_no"], "passage").collect()
    for i, t in enumerate(TEXTS):
        dense = python_embed(t)
        mine = {r.bucket: r.weight for r in rows if r.id == str(i)}
        assert mine == {b: w for b, w in enumerate(dense) if w != 0} or all(
            abs(mine.get(b, 0.0) - w) < 1e-12 for b, w in enumerate(dense))
        if mine:
            assert abs(sum(w * w for w in mine.values()) - 1) < 1e-9


def brute_top_k(queries, corpus, k, exclude_self=False):
    """queries: {qid: vec}; corpus: list of (doc, vec). Best row per doc, rounded, ties by doc."""
    out = {}
    for q, qv in queries.items():
        best = {}
        for doc, v in corpus:
            if exclude_self and doc == q:
                continue
            qa, va = np.asarray(qv), np.asarray(v)
            nq, nv = np.linalg.norm(qa), np.linalg.norm(va)
            s = float(qa @ va / (nq * nv)) if nq and nv else 0.0
            best[doc] = max(best.get(doc, -2.0), round(s, 6))
        out[q] = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_exact_top_k_matches_brute_force(spark, sf001):
    vecs = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.size("embedding") == 64)
    rows = [(r.vec_id, list(r.embedding)) for r in vecs.collect()]
    got = search.knn_vectors(spark, vecs, key="vec_id", column="embedding", dims=64).collect()
    want = brute_top_k({q: v for q, v in rows[:60]}, rows, 3, exclude_self=True)
    mine = {}
    for r in got:
        mine.setdefault(r.vec_id, []).append((r.rank, r.neighbour_id, r.score))
    for q, expected in want.items():
        ranked = [(d, s) for _, d, s in sorted(mine[q])]
        assert [d for d, _ in ranked] == [d for d, _ in expected]
        assert np.allclose([s for _, s in ranked], [s for _, s in expected], atol=1e-9)


def test_top_k_is_prefix_of_top_k_plus_one(spark, sf001):
    vecs = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.size("embedding") == 64)
    vec = VectorColumn("embedding", 64)
    three = exact_top_k(spark, vecs, vecs, doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec,
                        k=3, exclude_self=True)
    four = exact_top_k(spark, vecs, vecs, doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec,
                       k=4, exclude_self=True).where("rank <= 3")
    assert sorted(three.select("q", "doc", "rank").collect()) == sorted(four.select("q", "doc", "rank").collect())


def test_batch_search_matches_brute_force(spark, sf0001):
    qs = spark.read.parquet(f"{sf0001}/questions.parquet")
    docs = spark.read.parquet(f"{sf0001}/crawl_docs.parquet")
    got = search.batch_search(spark, qs, docs).collect()
    current = search.latest_documents(docs)
    corpus = [(r.id, python_embed(r.passage)) for r in search.passages(current).collect()]
    valid = [(r.query_id, r.text.strip("".join(map(chr, range(33))))) for r in qs.collect() if r.text is not None]
    queries = {q: python_embed(t) for q, t in valid if t}
    want = brute_top_k(queries, corpus, 3)
    mine = {}
    for r in got:
        mine.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    assert set(mine) == {q for q, v in want.items() if v}
    for q, expected in want.items():
        ranked = sorted(mine.get(q, []))
        assert [d for _, d, _ in ranked] == [d for d, _ in expected]
        assert np.allclose([s for *_, s in ranked], [s for _, s in expected], atol=1e-6)


def test_approximate_search_recall(spark, data_dir):
    """Only a twentieth of each block is scored in full."""
    vecs = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where(F.size("embedding") == 64).repartition(1)
    vec = VectorColumn("embedding", 64)
    few = vecs.where("vec_id % 10 = 0")
    exact = exact_top_k(spark, vecs, few, doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec,
                        exclude_self=True)
    approx = shortlist_top_k(spark, vecs, few, doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec,
                             exclude_self=True)
    recall = recall_against_exact(approx, exact).first()["recall"]
    assert 0.9 <= recall
    rows = approx.collect()
    assert all(r.q != r.doc for r in rows) and {r.rank for r in rows} == {1, 2, 3}
    true = {(r.q, r.doc): r.score for r in exact.collect()}
    assert all(abs(true.get((r.q, r.doc), r.score) - r.score) < 1e-6 for r in rows)


def test_approximate_search_with_one_question_and_many_passages(spark):
    # Made-up codes; each document has five rows, in any order.
    rows = [(f"d{k % 40}", k // 40, [(k * j) % 32 for j in range(1, 9)]) for k in range(200)]
    corpus = spark.createDataFrame(rows, "id string, chunk_no int, codes array<int>").repartition(7)
    vec = VectorColumn("codes", 16, codes=True)
    for ids in ([], [3], [3, 4, 5]):
        asked = spark.createDataFrame([(i, [i, 2 * i, 9]) for i in ids], "query_id long, codes array<int>")
        args = dict(doc_key="id", chunk_key="chunk_no", corpus_vec=vec, query_vec=vec)
        approx = shortlist_top_k(spark, corpus, asked, num_candidates=20, **args).collect()
        exact = {(r.q, r.doc): r.score for r in exact_top_k(spark, corpus, asked, k=40, **args).collect()}
        assert sorted((r.q, r.rank) for r in approx) == [(i, rank) for i in ids for rank in (1, 2, 3)]
        assert all(exact[r.q, r.doc] == r.score for r in approx)


def test_shortlist_is_one_per_query_over_all_blocks(spark, monkeypatch):
    """Made-up vectors in many blocks: only the documents nearest over the whole corpus are scored."""
    from quarry.operators import knn
    monkeypatch.setattr(knn, "_BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    corpus = spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(3)
    vec = VectorColumn("v", 8)
    args = dict(doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec, exclude_self=True)
    asked = corpus.where("vec_id < 30")
    assert shortlist_top_k(spark, corpus, asked, k=50, num_candidates=7, **args).groupBy("q").count().where("count <> 7").count() == 0
    approx = shortlist_top_k(spark, corpus, asked, num_candidates=20, **args)
    assert recall_against_exact(approx, exact_top_k(spark, corpus, asked, **args)).first()["recall"] >= 0.9


def test_hit_passages_explain_every_hit(spark, sf0001):
    found = {(r.query_id, r.rank): r for r in jobs.hit_passages(spark, sf0001).collect()}
    hits = jobs.batch_search(spark, sf0001).collect()
    assert len(found) == len(hits)
    texts = {(r.id, r.chunk_no): r.passage for r in jobs.passages(spark, sf0001).collect()}
    asked = {r.query_id: python_embed(r.question) for r in jobs.valid_questions(spark, sf0001).where("valid").collect()}
    for h in hits:
        r = found[h.query_id, h.rank]
        scores = [round(float(np.dot(asked[h.query_id], python_embed(texts[h.id, k]))), 6) for k in range(sum(i == h.id for i, _ in texts))]
        assert (r.id, r.score) == (h.id, h.score) and r.passage == texts[h.id, r.best_chunk]
        assert abs(max(scores) - scores[r.best_chunk]) < 2e-6 and r.matched == sum(s > 0 for s in scores)


def test_approximate_search_survives_zero_vectors(spark):
    # Made-up codes: 2 and 3 are bucket 1 with opposite signs, so rows 1 and 2 hash to the zero vector.
    rows = [(i, [2, 3] if i < 3 else [2 * (i % 7), 2 * ((i * 5) % 11) + 1, 2 * (i % 13)]) for i in range(1, 400)]
    corpus = spark.createDataFrame(rows, "vec_id long, codes array<int>")
    vec = VectorColumn("codes", 16, codes=True)
    exact = exact_top_k(spark, corpus, corpus, doc_key="vec_id", query_key="vec_id", corpus_vec=vec,
                        query_vec=vec, k=3, exclude_self=True)
    approx = shortlist_top_k(spark, corpus, corpus, doc_key="vec_id", query_key="vec_id", corpus_vec=vec, query_vec=vec,
                       k=3, num_candidates=20, exclude_self=True)
    got = approx.collect()
    assert len({(r.q, r.doc) for r in got}) == len(got)
    assert all(r.q != r.doc for r in got)
    assert recall_against_exact(approx, exact).first()["recall"] >= 0.5


def test_result_listing_hides_body_unless_debug(spark):
    hits = spark.createDataFrame([(1, 1, "a", "T", "u", "B", 0.5)],
                                 "query_id long, rank int, id string, title string, url string, body string, score float")
    assert search.result_listing(hits).columns == ["query_id", "rank", "title", "url", "score"]
    assert search.result_listing(hits, debug=True).columns[-1] == "body"


def test_exact_top_k_same_in_any_layout(spark, sf001):
    vecs = spark.read.parquet(f"{sf001}/embeddings.parquet").where("size(embedding) = 64")
    args = dict(doc_key="vec_id", query_key="vec_id", corpus_vec=VectorColumn("embedding", 64), query_vec=VectorColumn("embedding", 64))
    one = exact_top_k(spark, vecs.repartition(1), vecs.repartition(1), exclude_self=True, **args)
    many = exact_top_k(spark, vecs.repartition(9), vecs.repartition(5), exclude_self=True, **args)
    assert sorted(one.collect()) == sorted(many.collect())
