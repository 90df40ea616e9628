"""Recorded model responses and saved hits, with expected values written by hand.  All rows are made up."""

import json

from pyspark.sql import functions as F

from quarry.operators import embedding
from quarry.plans import search


def test_decode_embedding_responses(spark):
    good = json.dumps({"embedding": [0.5, -1, 2e-3]})
    rows = [(1, 200, good), (2, 500, good), (3, 200, good[:-4]), (4, 200, '{"embedding": [1.0]}'), (5, 200, '{"embedding": []}'),
            (6, 200, '{"other": 1}'), (7, 200, '{"embedding": [1, null, 2]}')]
    table = spark.createDataFrame(rows, "request_id long, status int, response string").withColumn("model", F.lit("m"))
    found = {r.request_id: (r.vector, r.valid, r.reason) for r in embedding.decode_embedding_responses(table, dims=3).collect()}
    assert found == {1: ([0.5, -1.0, 0.002], True, None), 2: (None, False, "status"), 3: (None, False, "parse"), 4: (None, False, "dims"),
                     5: (None, False, "dims"), 6: (None, False, "parse"), 7: (None, False, "parse")}


def test_filter_applies_before_the_best_are_chosen(spark):
    bodies = ["tide tide tide", "tide tide", "tide and wind", "wind"]
    docs = spark.createDataFrame([(f"d{k}", None, "u", body, f"h{k % 2}", None) for k, body in enumerate(bodies)],
                                 "id string, title string, url string, body string, url_host string, last_crawled_at timestamp")
    questions = spark.createDataFrame([(7, " tide "), (8, "\t")], "query_id long, text string")
    found = search.batch_search(spark, questions, docs, k=2).orderBy("rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(7, "d0"), (7, "d1")]
    found = search.batch_search(spark, questions, docs, k=2, doc_filter=F.col("url_host") == "h0", filter_columns=("url_host",)).orderBy("rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(7, "d0"), (7, "d2")] and found[0].score == 1
