"""Where jobs put the tables they write when the caller names no path.

Jobs that must write (the enriched table, upserted indexes, streaming
checkpoints) take explicit paths.  When a caller gives none, a fresh folder is
made under the shared folder the cluster names in ``spark.checkpoint.dir``,
or, where that is unset, under the warehouse folder the session already
writes tables to.  No machine-local default is ever picked here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (base or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/quarry-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared folder afterwards, so lost executors lose nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
