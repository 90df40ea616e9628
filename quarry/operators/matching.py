"""Finding which documents contain which texts, without pairing every text with every document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a pattern that a document must hold before it is compared with the pattern as a whole.
KEYS = 3
#: Up to this size the words looked for are sent to every task; beyond it, words meet in a shuffle.
BROADCAST_BYTES = 32 << 20


def _words(text: str):
    return F.split(text, " ")


def contains_any(docs: DataFrame, doc_key: str, text: str, patterns: DataFrame, pattern_key: str, pattern: str) -> DataFrame:
    """(doc_key, pattern_id) for every document containing a pattern as an exact substring.

    A document that contains "...a b c..." has all words but the outer two as
    words of its own.  Each pattern is looked up by its rarest such words, and
    only documents that hold them all are searched for the whole pattern.
    Patterns of one or two words have no inner word; every document is searched
    for these.  Null and empty patterns are in no document.
    """
    texts = docs.select(doc_key, F.col(text).alias("_text"))
    wanted = patterns.where(F.length(pattern) > 0).select(F.col(pattern_key).alias("pattern_id"), F.col(pattern).alias("_pattern"))
    size = wanted.agg(F.sum(F.octet_length("_pattern"))).first()[0] or 0
    sent = F.broadcast if size <= BROADCAST_BYTES else lambda df: df

    long = F.size(_words("_pattern")) > 2
    inner = wanted.where(long).select("_pattern").distinct().select(
        "_pattern", F.explode(F.array_distinct(F.slice(_words("_pattern"), 2, F.size(_words("_pattern")) - 2))).alias("_word"))
    held = texts.select(doc_key, F.explode(F.array_distinct(_words("_text"))).alias("_word"))
    documents = held.join(sent(inner.select("_word").distinct()), "_word").groupBy("_word").count()
    rarest = (inner.join(documents, "_word", "left").groupBy("_pattern")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "_word"))), 1, KEYS).alias("_keys"))
              .select("_pattern", F.size("_keys").alias("_all"), F.explode("_keys._word").alias("_word")))
    likely = (held.join(sent(rarest), "_word").groupBy(doc_key, "_pattern").agg(F.count(F.lit(1)).alias("_n"), F.first("_all").alias("_all"))
              .where(F.col("_n") == F.col("_all")).select(doc_key, "_pattern"))
    found = texts.join(likely, doc_key).where(F.contains("_text", "_pattern")).select(doc_key, "_pattern").join(wanted, "_pattern")
    short = texts.join(wanted.where(~long), F.contains("_text", "_pattern"))
    return found.select(doc_key, "pattern_id").unionByName(short.select(doc_key, "pattern_id")).distinct()
