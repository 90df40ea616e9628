"""Ready-to-run training-text jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.context_tree import text_scores
from quarry.llm.decontamination import benchmark_hits
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.lexical_search import ranked_documents
from quarry.llm.licences import licence_notices
from quarry.llm.mixing import mixed
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.passages import without_repeated_passages
from quarry.llm.personal_data import personal_data
from quarry.llm.quality import fit, graded, grades
from quarry.llm.sharding import sharded
from quarry.llm.strings import without_repeated_strings
from quarry.sources.tables import read_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each shared document."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each shared document a mix by source weights takes."""
    return mixed(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each shared document belongs to, and whether it stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each shared document in a reproducible shuffle over 24 shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
    return sharded(docs, 24).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                    F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of shared documents that are alike in at least 80% of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), length=2)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade (0 toxic, 1 poor, 2 good) of each shared document, and whether a quality filter keeps it."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, grades(read_table(spark, folder, "labels")), n_grades=3)
    return graded(docs, model, top=2).withColumn("kept", F.col("p_top") >= 0.5)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each shared document: places of the four basic phrases, and all labels."""
    basic = ("gnu general public license", "apache license", "cc by", "mit license")
    hits = licence_notices(read_table(spark, folder, "documents"))
    labels = lambda array: F.array_join(F.array_sort(F.array_distinct(array["label"])), ",")
    return (hits.withColumn("basic", F.filter("hits", lambda h: h["phrase"].isin(*basic)))
            .withColumn("at", F.array_distinct(F.transform("basic", lambda h: F.struct(h["word"].alias("word"), h["phrase"].alias("phrase")))))
            .select("doc_id", "n_words", F.size("at").cast("long").alias("n_base"),
                    F.array_min("at.word").alias("first_word"), F.array_max("at.word").alias("last_word"),
                    labels(F.col("basic")).alias("base_labels"), labels(F.col("hits")).alias("labels"),
                    F.coalesce(F.array_max("hits.score"), F.lit(0.0)).alias("score")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each shared document without passages of 13 words that an earlier one holds."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each shared document to models of nine tenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = text_scores(read_table(spark, folder, "documents"), learn)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each shared document without strings of 100 bytes that stand earlier in the corpus."""
    kept = without_repeated_strings(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each shared document: numbers of the four basic kinds, and all spans as kind:start:end."""
    basic = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, basic), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten shared documents that match the words of each benchmark item best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth shared vector, in steps of 1/256; every seventh vector counts for the next label."""
    vectors = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives(vectors.where(finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
