"""Exact deduplication of texts by salted digest groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

SPACES = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are equal up to the length of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of
    the group), ``group_size``, ``kept`` and ``digest`` of the normalised text.

    Copies are combined in three steps: inside each task, then per digest and
    salt, then per digest.  A text with very many copies thus meets in one
    task only as one row per salt.  Every step groups by the whole text as
    well as its digest, so texts whose digests collide stay apart.

    A null text counts as empty.  Rows that share a doc_id and text count each
    and are kept alike.  A null doc_id never stays ahead of another; a group of
    only such rows has a null ``keep_id`` and keeps them all.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACES, " ")
    rows = (docs.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts))))
    salted = rows.groupBy("digest", "salt", "text").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.min("first_id").alias("keep_id"), F.sum("n").alias("group_size"))
    winners = checkpointed(groups.select("digest", "keep_id", "group_size"))
    keys = ["digest"]
    if winners.groupBy("digest").count().where("count > 1").limit(1).count():
        winners, keys = groups, ["digest", "text"]  # one digest for several texts
    return (rows.select("doc_id", *keys).join(winners, keys)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
