"""Vectors that are kept for later runs: an outside model's by text, and the passage index that searches read in part."""

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.vector_store import stored_encoder, stored_vectors
from quarry.plans import jobs, search

DOCS = "id string, title string, url string, body string, last_crawled_at timestamp"
CHANGES = "change_id long, id string, title string, url string, body string, changed_at timestamp, batch_no int"


class Recording:
    """A made-up model that notes what it is sent, one file per call, and fails when told to."""

    def __init__(self, log):
        self.log = log

    def embed(self, texts):
        if os.path.exists(f"{self.log}/fail"):
            raise ConnectionError("made up for the test")
        with open(f"{self.log}/{uuid.uuid4().hex}", "w") as out:
            out.write("\x00".join(texts))
        return [np.full(384, float(len(t))) for t in texts]


def sent(log):
    return [text for name in os.listdir(log) if name != "fail" for text in open(f"{log}/{name}").read().split("\x00")]


@pytest.fixture
def crawl(spark, tmp_path):
    """A made-up crawl in which texts repeat, and two batches of changes."""
    at = lambda day: F.to_timestamp(F.lit(f"2026-01-{day:02d}"))
    docs = [("a", "Same", "u", "Same", None), ("b", " ", "u", "One. Two.", None), ("c", None, "u", None, None), (None, "lost", "u", "lost", None)]
    changes = [(1, "b", "New", "u", "Same", None, 0), (2, "b", "Newer", "u", "Three.", None, 0), (3, None, "x", "u", "y", None, 0),
               (4, "d", "Newer", "u", "One. Two.", None, 1), (5, "a", None, "u", "Four.", None, 1)]
    spark.createDataFrame(docs, DOCS).withColumn("last_crawled_at", at(1)).write.parquet(f"{tmp_path}/in/crawl_docs.parquet")
    spark.createDataFrame(changes, CHANGES).withColumn("changed_at", at(2)).write.parquet(f"{tmp_path}/in/doc_changes.parquet")
    (tmp_path / "log").mkdir()
    return tmp_path


def test_a_failing_model_fails_the_job_and_nothing_is_lost(spark, crawl):
    log, store, target = f"{crawl}/log", f"{crawl}/store", f"{crawl}/target"
    run = lambda: jobs.provider_enrichment(spark, f"{crawl}/in", lambda: Recording(log), store, target)
    open(f"{log}/fail", "w").close()
    with pytest.raises(Exception, match="Failed to encode text"):
        run()
    os.rename(f"{log}/fail", f"{crawl}/mended")
    assert run().count() == 5 and len(sent(log)) == 5 and stored_vectors(spark, store).where("vector is null").count() == 0


def test_a_small_batch_leaves_the_stored_vectors_in_place(spark, tmp_path, capsys):
    log = tmp_path / "log"
    log.mkdir()
    spark.range(2_000).selectExpr("cast(id as string) id", "'t' title", "repeat(sha2(cast(id as string), 256), 3) body").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the documents, more than the digests of one
    try:
        encode = stored_encoder(spark, f"{tmp_path}/store", lambda: Recording(str(log)))
        encode(docs, "initial")
        capsys.readouterr()
        encode(docs.where("id = '7'"), "changes", 0).explain()
        assert "BroadcastHashJoin [digest" in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
