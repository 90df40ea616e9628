"""Sentences, word counts and passages of document bodies.

The whole chain is column expressions evaluated row by row: one document's
sentences are packed inside its own row, so chunking adds no shuffle and keeps
whatever partitioning the documents already have (hash by id after
:func:`quarry.operators.documents.latest_documents`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import settings
from quarry.functions.text import is_blank_strict, pack_passages, sentences, word_count


def with_sentences(docs: DataFrame, text: str = "body") -> DataFrame:
    """Add ``sentences``: the ordered sentences of ``text`` (empty when blank)."""
    return docs.withColumn("sentences", sentences(F.col(text)))


def with_passages(docs: DataFrame, text: str = "body", max_words: int = settings.MAX_WORDS) -> DataFrame:
    """Add ``passages``: ``array<struct<passage, words>>`` packed greedily.

    Null or blank text (only characters up to U+0020) gives an empty array.
    """
    sents = F.when(is_blank_strict(F.col(text)), F.array().cast("array<string>")).otherwise(sentences(F.col(text)))
    return docs.withColumn("passages", pack_passages(sents, max_words))


def exploded(rows: DataFrame, keys: list[str], items: str, position: str, item: str) -> DataFrame:
    """One row per element of ``items`` with its position; rows without elements are left out.

    They are left out afterwards: with a plain explode Spark tests the size of
    the array first, and works out every array once more for it.
    """
    return rows.select(*keys, F.posexplode_outer(items).alias(position, item)).where(F.col(position).isNotNull())


def split_sentences(docs: DataFrame, key: str = "id", text: str = "body") -> DataFrame:
    """One row per (key, sentence_no) with the sentence text."""
    return exploded(with_sentences(docs.select(key, text), text), [key], "sentences", "sentence_no", "sentence")


def word_counts(sentence_rows: DataFrame, key: str = "id") -> DataFrame:
    """Words of each sentence, counted as the passage limit counts them."""
    return sentence_rows.select(key, "sentence_no", word_count(F.col("sentence")).alias("words"))


def passages(docs: DataFrame, key: str = "id", text: str = "body",
             max_words: int = settings.MAX_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (key, chunk_no) with the passage text and its word total."""
    packed = with_passages(docs.select(key, text, *keep), text, max_words)
    return exploded(packed, [key, *keep], "passages", "chunk_no", "p").select(
        key, F.col("chunk_no").cast("int").alias("chunk_no"), F.col("p.passage").alias("passage"),
        F.col("p.words").alias("words"), *keep)


def nested_chunks(docs: DataFrame, max_words: int = settings.MAX_WORDS) -> DataFrame:
    """Per document, the ordered list of its passage texts (never null)."""
    return with_passages(docs.select("id", "body"), "body", max_words).select(
        "id", F.transform("passages", lambda p: p["passage"]).alias("passages"))


def passage_counts(docs: DataFrame, max_words: int = settings.MAX_WORDS) -> DataFrame:
    """Passages and words per document, with its url."""
    packed = with_passages(docs.select("id", "url", "body"), "body", max_words)
    return packed.select(
        "id", "url",
        F.size("passages").cast("int").alias("n_passages"),
        F.aggregate("passages", F.lit(0).cast("bigint"), lambda acc, p: acc + p["words"]).alias("n_words"),
    )


def oversize_passages(docs: DataFrame, max_words: int = settings.MAX_WORDS) -> DataFrame:
    """Passages over the limit; each is one sentence longer than the limit."""
    rows = passages(docs, max_words=max_words, keep=("url",))
    return rows.where(F.col("words") > max_words).select("id", "chunk_no", "url", "words")


def host_passage_stats(docs: DataFrame, max_words: int = settings.MAX_WORDS) -> DataFrame:
    """Per host: documents, documents with passages, passages, words, longest passage.

    Each document is reduced to one row of counts first; the group-by then
    combines partial counts map-side, so a host holding a large share of the
    index costs no more than any other.
    """
    packed = with_passages(docs.select("url_host", "body"), "body", max_words)
    per_doc = packed.select(
        "url_host",
        F.size("passages").alias("n"),
        F.aggregate("passages", F.lit(0).cast("bigint"), lambda acc, p: acc + p["words"]).alias("w"),
        F.array_max(F.transform("passages", lambda p: p["words"])).alias("m"),
    )
    return per_doc.groupBy("url_host").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("n") > 0, True)).alias("with_passages"),
        F.sum("n").cast("bigint").alias("passages"),
        F.sum("w").cast("bigint").alias("words"),
        F.max("m").cast("int").alias("max_words"),
    )


def distinct_passages(passage_rows: DataFrame) -> DataFrame:
    """How much embedding work repeated passage texts save.

    Texts are grouped by their SHA-256 digest, so only 32 bytes per passage
    cross the shuffle instead of the text; partial counts are combined
    map-side, so one text repeated across a large share of the rows is cheap.
    """
    per_text = passage_rows.groupBy(F.unhex(F.sha2("passage", 256)).alias("h")).agg(F.count(F.lit(1)).alias("n"))
    return per_text.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("passages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_texts"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("top_repeat"),
    )
