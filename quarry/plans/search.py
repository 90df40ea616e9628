"""Batch question search over the current crawl index and the shared documents.

Questions and passages use the built-in hashed encoder unless a caller passes
its own vectors.  Passage vectors stay as compact hash codes right up to the
scorer, which expands them per Arrow batch; the corpus is scanned in place
and never shuffled (see :mod:`quarry.operators.knn`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import settings
from quarry.functions.text import is_blank_strict, strict_trim
from quarry.functions.vectors import codes_similarity, hash_codes
from quarry.operators.chunking import passages
from quarry.operators.documents import latest_documents
from quarry.operators.knn import (VectorColumn, exact_top_k, shortlist_top_k, positive_pairs, recall_against_exact,
                                  recall_per_query)
from quarry.operators.questions import usable_questions, valid_questions
from quarry.operators.word_search import word_top_k
from quarry.session import checkpointed
from quarry.sources.tables import spread


def _codes(dims: int) -> VectorColumn:
    return VectorColumn("codes", dims, codes=True)


def passage_codes(docs: DataFrame, key: str = "id", text: str = "body",
                  max_words: int = settings.MAX_WORDS, dims: int = settings.DIMS) -> DataFrame:
    """(key, chunk_no, codes): the passage corpus in hashed form."""
    return passages(docs, key=key, text=text, max_words=max_words).select(
        key, "chunk_no", hash_codes(F.col("passage"), dims).alias("codes"))


def question_codes(questions: DataFrame, dims: int = settings.DIMS) -> DataFrame:
    """(query_id, codes) for the usable rows of the question table."""
    return usable_questions(valid_questions(questions)).select(
        "query_id", hash_codes(F.col("question"), dims).alias("codes"))


def current_for_hits(hits: DataFrame, crawl_docs: DataFrame) -> DataFrame:
    """Current versions of just the documents named by hits.

    The raw index is semi-joined to the hit ids before the per-id dedupe, so
    the dedupe touches a few rows instead of the whole index.
    """
    ids = hits.select(F.col("doc").alias("id")).distinct()
    return latest_documents(crawl_docs.join(ids, "id", "left_semi"), ["id", "title", "url", "body"])


def with_documents(hits: DataFrame, crawl_docs: DataFrame) -> DataFrame:
    """Hits with their current documents' fields.

    The hits (at most ``questions x k`` rows) are checkpointed first: they are
    read twice, for their ids and for the join, and would otherwise be
    searched twice.
    """
    hits = checkpointed(hits)
    return attach_documents(hits, current_for_hits(hits, crawl_docs))


def attach_documents(hits: DataFrame, current: DataFrame) -> DataFrame:
    """Hits (q, doc, score, rank) with title, url and body from current documents (one row per id)."""
    docs = current.select(F.col("id").alias("doc"), "title", "url", "body")
    return (hits.join(docs, "doc", "left")
            .select(F.col("q").alias("query_id"), "rank", F.col("doc").alias("id"), "title", "url", "body",
                    F.col("score").cast("float").alias("score")))


def top_documents(spark: SparkSession, passages: DataFrame, questions: DataFrame, k: int = settings.K, dims: int = settings.DIMS) -> DataFrame:
    """(q, doc, score, rank): the exact best documents for hashed questions among hashed passages (id, chunk_no, codes)."""
    return exact_top_k(spark, passages, questions, doc_key="id", chunk_key="chunk_no", corpus_vec=_codes(dims), query_vec=_codes(dims), k=k)


def search_hits(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                k: int = settings.K, doc_filter: Column | None = None, filter_columns: tuple[str, ...] = (),
                max_words: int = settings.MAX_WORDS, dims: int = settings.DIMS) -> DataFrame:
    """(q, doc, score, rank): the best ``k`` current documents per valid question by passage similarity."""
    docs = latest_documents(crawl_docs, ["id", "body", *filter_columns])
    if doc_filter is not None:
        docs = docs.where(doc_filter)
    return top_documents(spark, passage_codes(docs, max_words=max_words, dims=dims), question_codes(questions, dims), k, dims)


def batch_search(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, **options) -> DataFrame:
    """The hits of :func:`search_hits` with their documents' fields.

    ``doc_filter`` is any predicate over the current documents, reading the
    columns named in ``filter_columns``; it applies before top-k, so each
    question still gets ``k`` documents when the filtered set has them.
    """
    return with_documents(search_hits(spark, questions, crawl_docs, **options), crawl_docs)


def hit_passages(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                 k: int = settings.K, dims: int = settings.DIMS) -> DataFrame:
    """For each hit, the passage that made its document match and how many of its passages match at all.

    Only the documents hit are cut into passages again.
    """
    hits = checkpointed(search_hits(spark, questions, crawl_docs, k=k, dims=dims))
    rows = passages(current_for_hits(hits, crawl_docs)).select(
        F.col("id").alias("doc"), "chunk_no", "passage", hash_codes(F.col("passage"), dims).alias("codes"))
    asked = question_codes(questions, dims).select(F.col("query_id").alias("q"), F.col("codes").alias("asked"))
    scored = (hits.join(rows, "doc").join(asked, "q")
              .withColumn("passage_score", codes_similarity(F.col("codes"), F.col("asked"), dims)))
    best = F.min(F.struct((-F.col("passage_score")).alias("s"), "chunk_no", "passage"))
    return (scored.groupBy(F.col("q").alias("query_id"), "rank", F.col("doc").alias("id"), "score")
            .agg(best.alias("best"), F.count(F.when(F.col("passage_score") > 0, 1)).cast("int").alias("matched"))
            .select("query_id", "rank", "id", F.col("best.chunk_no").cast("int").alias("best_chunk"), "best.passage",
                    F.col("score").cast("float").alias("score"), "matched"))


def enriched_search(spark: SparkSession, questions: DataFrame, enriched: DataFrame, *, k: int = settings.K, dims: int = settings.DIMS) -> DataFrame:
    """The batch search over the vectors stored in an enriched table: no body is cut or encoded again."""
    stored = enriched.select("id", F.posexplode("body_chunks").alias("chunk_no", "chunk")).select("id", "chunk_no", F.col("chunk.predicted_value").alias("vector"))
    hits = checkpointed(exact_top_k(spark, stored, question_codes(questions, dims), doc_key="id", chunk_key="chunk_no",
                                    corpus_vec=VectorColumn("vector", dims), query_vec=_codes(dims), k=k))
    found = enriched.select("id", "title", "url", "body").join(hits.select(F.col("doc").alias("id")).distinct(), "id", "left_semi")
    return attach_documents(hits, found)


def result_listing(hits: DataFrame, debug: bool = False) -> DataFrame:
    """Search results for display: question, rank, title, url and score; the body only with ``debug``."""
    return hits.select("query_id", "rank", "title", "url", "score", *(["body"] if debug else []))


def hybrid_search(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *, k: int = settings.K,
                  listed: int = 100, dims: int = settings.DIMS) -> DataFrame:
    """The best ``k`` documents per question by its words and its vector together (reciprocal rank fusion).

    The ``listed`` best documents by vector and by words each give a document
    1 / (60 + its rank there); ``vector_rank`` and ``word_rank`` are null where it is not listed.
    """
    docs = checkpointed(latest_documents(crawl_docs, ["id", "body"]))
    by_vector = top_documents(spark, passage_codes(docs, dims=dims), question_codes(questions, dims), listed, dims)
    by_words = word_top_k(docs, usable_questions(valid_questions(questions)), k=listed)
    none = F.lit(None).cast("int")
    both = (by_vector.select("q", "doc", F.col("rank").alias("vector_rank"), none.alias("word_rank"))
            .unionByName(by_words.select("q", "doc", none.alias("vector_rank"), F.col("rank").alias("word_rank")))
            .groupBy("q", "doc").agg(F.max("vector_rank").alias("vector_rank"), F.max("word_rank").alias("word_rank")))
    share = [F.coalesce(1 / (60 + F.col(c)), F.lit(0.0)) for c in ("vector_rank", "word_rank")]
    best = Window.partitionBy("q").orderBy(F.desc("score"), "doc")
    return (both.withColumn("score", F.round(share[0] + share[1], settings.SCORE_DECIMALS))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("q").alias("query_id"), "rank", F.col("doc").alias("id"), "score", "vector_rank", "word_rank"))


def title_search(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                 k: int = settings.K, dims: int = settings.DIMS) -> DataFrame:
    """Best ``k`` documents per question by title vector; documents without a title never appear."""
    docs = latest_documents(crawl_docs, ["id", "title"]).where(~is_blank_strict(F.col("title")))
    corpus = docs.select("id", hash_codes(F.col("title"), dims).alias("codes"))
    hits = exact_top_k(spark, corpus, question_codes(questions, dims), doc_key="id",
                       corpus_vec=_codes(dims), query_vec=_codes(dims), k=k)
    return with_documents(hits, crawl_docs)


def parent_collapse(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                    max_words: int = settings.MAX_WORDS, dims: int = settings.DIMS) -> DataFrame:
    """Every (question, document) pair with a passage scoring above 0.

    ``score`` is the best passage's score, ``best_chunk`` its chunk_no
    (smallest on ties) and ``matched`` the number of passages above 0.
    """
    pairs = positive_pairs(spark, passage_codes(latest_documents(crawl_docs, ["id", "body"]), max_words=max_words,
                                                dims=dims),
                           question_codes(questions, dims), doc_key="id", chunk_key="chunk_no",
                           corpus_vec=_codes(dims), query_vec=_codes(dims))
    return pairs.select(F.col("q").alias("query_id"), F.col("doc").alias("id"), "score", "best_chunk", "matched")


def approx_batch_search(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                        k: int = settings.K, num_candidates: int = settings.NUM_CANDIDATES,
                        dims: int = settings.DIMS,
                        with_recall: bool = False):
    """Batch search that scores only a shortlist of documents per question in full.

    With ``with_recall`` also returns a one-row DataFrame with the recall
    against exact search over the same questions.
    """
    corpus = passage_codes(latest_documents(crawl_docs, ["id", "body"]), dims=dims)
    corpus = checkpointed(corpus) if with_recall else corpus  # searched twice then
    qs = question_codes(questions, dims)
    hits = shortlist_top_k(spark, corpus, qs, doc_key="id", chunk_key="chunk_no", corpus_vec=_codes(dims),
                     query_vec=_codes(dims), k=k, num_candidates=num_candidates)
    hits = checkpointed(hits)
    result = attach_documents(hits, current_for_hits(hits, crawl_docs))
    if not with_recall:
        return result
    exact = exact_top_k(spark, corpus, qs, doc_key="id", chunk_key="chunk_no", corpus_vec=_codes(dims),
                        query_vec=_codes(dims), k=k)
    return result, recall_against_exact(hits, exact)


def approx_search_recall(spark: SparkSession, questions: DataFrame, crawl_docs: DataFrame, *,
                         k: int = settings.K, num_candidates: int = settings.NUM_CANDIDATES,
                         dims: int = settings.DIMS) -> DataFrame:
    """Per valid question: exact hits, how many the shortlist search also returns, and the recall."""
    corpus = checkpointed(passage_codes(latest_documents(crawl_docs, ["id", "body"]), dims=dims))  # searched twice
    qs = question_codes(questions, dims)
    vec = _codes(dims)
    approx = shortlist_top_k(spark, corpus, qs, doc_key="id", chunk_key="chunk_no", corpus_vec=vec, query_vec=vec, k=k,
                       num_candidates=num_candidates)
    exact = exact_top_k(spark, corpus, qs, doc_key="id", chunk_key="chunk_no", corpus_vec=vec, query_vec=vec, k=k)
    return recall_per_query(approx, exact).select(
        F.col("q").alias("query_id"), "exact", "matched", F.col("recall").cast("double").alias("recall"))


# ---------------------------------------------------------------- shared documents

def shared_documents(documents: DataFrame) -> DataFrame:
    """The shared ``documents`` table in crawl-index shape: id text, body, no title or url."""
    return spread(documents, "doc_id").select(
        F.col("doc_id").cast("string").alias("id"), F.col("text").alias("body"), "lang", "source", "n_chars")


def benchmark_questions(benchmark: DataFrame, dims: int = settings.DIMS) -> DataFrame:
    text = F.col("text")
    return benchmark.where(~is_blank_strict(text)).select(
        F.col("item_id").alias("query_id"), hash_codes(strict_trim(text), dims).alias("codes"))


def benchmark_search(spark: SparkSession, benchmark: DataFrame, documents: DataFrame, *,
                     k: int = settings.K, dims: int = settings.DIMS, doc_filter: DataFrame | None = None) -> DataFrame:
    """Best ``k`` shared documents per benchmark item; ``doc_filter`` is a table of allowed doc_ids."""
    docs = spread(documents.where(F.col("doc_id").isNotNull()), "doc_id")
    if doc_filter is not None:
        docs = docs.join(doc_filter, "doc_id", "left_semi")
    corpus = passage_codes(docs, key="doc_id", text="text", dims=dims)
    hits = exact_top_k(spark, corpus, benchmark_questions(benchmark, dims), doc_key="doc_id", chunk_key="chunk_no",
                       corpus_vec=_codes(dims), query_vec=_codes(dims), k=k)
    return hits.select(F.col("q").alias("item_id"), "rank", F.col("doc").alias("doc_id"),
                       F.col("score").cast("float").alias("score"))


def good_documents(labels: DataFrame) -> DataFrame:
    """doc_ids whose every label row says good quality and not toxic."""
    ok = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return (labels.groupBy("doc_id").agg(F.min(F.coalesce(ok, F.lit(False)).cast("int")).alias("ok"))
            .where(F.col("ok") == 1).select("doc_id"))


def knn_vectors(spark: SparkSession, vectors: DataFrame, *, key: str, column: str, dims: int,
                k: int = settings.K, approximate: bool = False, num_candidates: int = settings.NUM_CANDIDATES) -> DataFrame:
    """k most similar other vectors per vector of a table (exact or through a shortlist)."""
    vec = VectorColumn(column, dims)
    if approximate:
        hits = shortlist_top_k(spark, vectors, vectors, doc_key=key, query_key=key, corpus_vec=vec, query_vec=vec, k=k,
                         num_candidates=num_candidates, exclude_self=True)
    else:
        hits = exact_top_k(spark, vectors, vectors, doc_key=key, query_key=key, corpus_vec=vec, query_vec=vec,
                           k=k, exclude_self=True)
    return hits.select(F.col("q").alias(key), "rank", F.col("doc").alias("neighbour_id"), "score")

