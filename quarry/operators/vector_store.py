"""Vectors of an outside model, kept by text, so that no text is ever sent twice.

The store is a table of committed parts: ``digest``, ``text``, ``first_batch``
and ``vector``.  Before a batch of documents is encoded, its texts are compared
with the digests in the store, and only new ones go to the model.  A run that
broke off finds the vectors of all its committed steps again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import settings
from quarry.functions.text import is_blank_strict
from quarry.operators.chunking import with_passages
from quarry.operators.providers import embed_with_provider
from quarry.session import fresh_dir
from quarry.sources.versioned import commit, committed, read_parts, step_committed


def _digest(text: str):
    return F.unhex(F.sha2(F.col(text), 256))


def stored_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Every text ever encoded: ``digest``, ``text``, ``first_batch``, ``vector``."""
    return read_parts(spark, store)


def _texts(packed: DataFrame) -> DataFrame:
    """(id, place, text) of what needs a vector: the title, at place -1, and the passages in order."""
    title = packed.where(~is_blank_strict(F.col("title"))).select("id", F.lit(-1).alias("place"), F.col("title").alias("text"))
    return packed.select("id", F.posexplode("passages.passage").alias("place", "text")).unionByName(title)


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def add_vectors(spark: SparkSession, texts: DataFrame, store: str, make_provider: Callable, step: str, *,
                first_batch: int | None = None, dims: int = settings.DIMS) -> None:
    """Encode those of ``texts`` (text) that the store lacks; a step committed before is skipped."""
    if step_committed(spark, store, step):
        return
    new = texts.select(_digest("text").alias("digest"), "text").dropDuplicates(["digest"])
    if committed(spark, store):
        new = new.join(stored_vectors(spark, store).select("digest"), "digest", "left_anti")
    new = new.select("digest", "text", F.lit(first_batch).cast("int").alias("first_batch"), F.col("text").alias("_sent"))
    commit(spark, embed_with_provider(new, "_sent", make_provider, dims=dims, dedupe=False).drop("dims"), store, step)


def stored_encoder(spark: SparkSession, store: str, make_provider: Callable, *, max_words: int = settings.MAX_WORDS,
                   dims: int = settings.DIMS) -> Callable[[DataFrame, str, int | None], DataFrame]:
    """A function that enriches documents (one row per id) with an outside model's vectors.

    It takes the documents, the name of the step and the batch to note for new
    texts, and returns them with ``title_embedding`` (null for a blank title)
    and ``body_chunks``, like the built-in enrichment.
    """
    def encode(docs: DataFrame, step: str, first_batch: int | None = None) -> DataFrame:
        cols = [c for c in docs.columns if c not in ("title_embedding", "body_chunks")]
        packed = with_passages(docs.select(*cols), "body", max_words)
        texts = _written(spark, _texts(packed).withColumn("digest", _digest("text")), "texts")
        add_vectors(spark, texts.select("text"), store, make_provider, step, first_batch=first_batch, dims=dims)
        # Written apart, the digests show how small they are: those of a batch go to the stored vectors, which stay where they are.
        found = (_written(spark, texts.select("id", "place", "digest"), "digests")
                 .join(stored_vectors(spark, store).select("digest", "vector"), "digest")
                 .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "vector"))).alias("_found")))
        of_title = F.filter("_found", lambda f: f["place"] == -1)
        of_body = F.coalesce(F.filter("_found", lambda f: f["place"] >= 0)["vector"], F.array().cast("array<array<double>>"))
        chunks = F.zip_with("passages", of_body, lambda p, v: F.struct(p["passage"].alias("passage"), v.alias("predicted_value")))
        return packed.join(found, "id", "left").select(*cols, F.try_element_at(of_title, F.lit(1))["vector"].alias("title_embedding"),
                                                       chunks.alias("body_chunks"))
    return encode
