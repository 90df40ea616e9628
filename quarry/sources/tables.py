"""Named tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder; parquet keeps pruning and pushdown."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer partitions than the cluster has cores.

    Text work (sentence splitting, tokenising, hashing) costs far more CPU per
    byte than reading; an input stored as a few large row groups would
    otherwise be processed by a few tasks.  Inputs already split at least as
    finely as the cluster's parallelism are left as they are, so large tables
    are never shuffled by this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
