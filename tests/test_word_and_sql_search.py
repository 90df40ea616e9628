"""Search by words, and search inside SQL texts, over small made-up tables."""

import math
import re

import pytest
from pyspark.errors import AnalysisException, ParseException
from quarry.plans import jobs
from quarry.plans.sql_search import SearchTable, sql_search

# Made-up documents: repeated words, an empty and a missing text, one without words.
DOCS = [("a", "Cats chase mice. Cats sleep.", "en"), ("b", "Dogs chase cats and cats and cats", "de"), ("c", "mice", "en"), ("d", "", "en"),
        ("e", None, "en"), ("f", "... !", "en"), ("g", "mice", None), ("h", "the " * 3000 + "mice", "en")]
ASKED = [(1, "cats CATS mice"), (2, "unheard words"), (3, "  "), (4, None), (5, "the dogs")]


def plain_scores(question):
    """BM25 of every document, one word at a time."""
    words = {i: re.findall(r"\w+", (body or "").lower()) for i, body, _ in DOCS}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(len, words.values())) / len(words)
    out = {}
    for t in set(re.findall(r"\w+", question.lower())):
        n = sum(t in w for w in words.values())
        for i, w in words.items():
            if f := w.count(t):
                out[i] = out.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    return sorted(((-round(s, 6), i) for i, s in out.items()))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "id string, body string, lang string").repartition(3)


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame(ASKED, "query_id long, text string")


def test_condition_applies_before_the_best_are_taken(spark, docs, questions):
    found = sql_search(spark, "SELECT * FROM {hits:lang = 'de' OR id IN (SELECT id FROM {documents} WHERE body = 'mice')}", questions, docs).collect()
    assert {(r.query_id, r.id) for r in found} == {(q, d) for q in (1, 2, 5) for d in "bcg"}


def test_search_in_plain_spark_sql(spark, sf0001):
    """The same hits as the filtered job, through spark.sql itself."""
    search = SearchTable(spark.read.parquet(f"{sf0001}/questions.parquet"), jobs.latest_documents(spark, sf0001))
    got = spark.sql("SELECT query_id, rank, id FROM {hits:url_host = 'proposals.example.org'}", hits=search)
    search.clear()
    want = jobs.filtered_search(spark, sf0001).select("query_id", "rank", "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_faulty_text_is_an_error_and_leaves_no_view(spark, docs, questions):
    before = len(spark.catalog.listTables())
    for text in ("SELECT nothing FROM {hits}", "SELEC * FROM {hits}", "SELECT * FROM {hits:colour = 1}"):
        with pytest.raises((AnalysisException, ParseException)):
            sql_search(spark, text, questions, docs)
    assert len(spark.catalog.listTables()) == before
