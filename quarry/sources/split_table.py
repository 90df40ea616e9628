"""Tables split by the hash of a key, of which an upsert rewrites only the pieces it touches.

A piece is a folder ``piece=<number>-of-<pieces>`` inside a committed part (see
:mod:`quarry.sources.versioned`).  The newest committed folder of a piece holds
all of its rows, so a change replaces whole pieces beside the old ones and the
commit switches all of them at once.  Files of other pieces stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.versioned import commit, committed, step_committed

_PIECE = "piece"


def piece_folders(spark: SparkSession, base: str) -> dict[str, str]:
    """The folder that holds each piece now; pieces without rows have none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    newest = {}
    for _, _, part in committed(spark, base):
        files = path(part).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in files.listStatus(path(part)):
            name = status.getPath().getName()
            if name.startswith(f"{_PIECE}="):
                newest[name.removeprefix(f"{_PIECE}=")] = f"{part}/{name}"
    return newest


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_split(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The whole table as last committed."""
    return _read(spark, list(piece_folders(spark, base).values()), schema)


def _commit(spark: SparkSession, rows: DataFrame, base: str, key: str, pieces: int, step: str) -> None:
    # repartition() places a row by the same hash, so each piece is written by one task.
    number = F.pmod(F.hash(key), F.lit(pieces))
    commit(spark, rows.repartition(pieces, key).withColumn(_PIECE, F.concat(number, F.lit(f"-of-{pieces}"))), base, step, folders_by=_PIECE)


def create_split(spark: SparkSession, rows: DataFrame, base: str, key: str, pieces: int, step: str) -> None:
    """Write ``rows`` as a new table of ``pieces`` pieces; choose them so that one fits a task."""
    _commit(spark, rows, base, key, pieces, step)


def upsert_split(spark: SparkSession, changes: DataFrame, base: str, schema: T.StructType, key: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], step: str) -> int:
    """Put ``merge(old rows, changes)`` in place of the pieces that ``changes`` touch; return their number.

    Changes without a key touch nothing.  A ``step`` that was committed before is skipped.
    """
    folders = piece_folders(spark, base)
    if step_committed(spark, base, step):
        return 0
    if not folders:
        raise FileNotFoundError(f"no table with rows under {base}")
    pieces = int(next(iter(folders)).split("-of-")[1])
    keyed = changes.where(F.col(key).isNotNull())
    touched = [r[0] for r in keyed.select(F.pmod(F.hash(key), F.lit(pieces))).distinct().collect()]  # at most one row a piece
    old = _read(spark, [folders[p] for p in (f"{n}-of-{pieces}" for n in touched) if p in folders], schema)
    if touched:
        _commit(spark, merge(old, keyed), base, key, pieces, step)
    return len(touched)
