"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that go on;
its result is written as Parquet and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import decontaminated
from quarry.llm.mixing import mixed_documents
from quarry.llm.near_dedup import without_near_duplicates
from quarry.llm.quality import good_documents
from quarry.llm.sharding import sharded
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def grade(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read like those labelled toxic or poor."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source, some twice, until it has its share of the corpus."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the corpus into 24 shards of equal row counts."""
    return sharded(docs, 24)


STAGES = [("grade", grade), ("deduplicate", deduplicate), ("decontaminate", decontaminate), ("mix", mix), ("shard", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the sharded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
