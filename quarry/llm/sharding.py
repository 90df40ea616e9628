"""Reproducible shuffling of a table into shards by a permutation of its row numbers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.running import with_running_total

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The place of each row number 0..n-1 in a shuffle of n rows.

    A Feistel network over pairs (left, right) below ceil(sqrt(n)) permutes a
    square slightly larger than n; a number that lands outside 0..n-1 walks on
    along its cycle until it is inside.  Any place can be worked out from the
    row number alone.
    """
    side = np.uint64(max(1, math.isqrt(max(n - 1, 0)) + 1))
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] // side, out[todo] % side
        for k in range(ROUNDS):
            left, right = right, (left + _mix(right, (seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % 2**64) % side) % side
        out[todo] = left * side + right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def sharded(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0..shards-1) and ``slot`` (place in the shard, without gaps from 0).

    Rows are numbered in order of doc_id over the whole table, the numbers are
    permuted, and place p of the shuffle is slot ``p // shards`` of shard
    ``p % shards``.  Shards differ by one row at most, whatever the data, and
    the same table gives the same shuffle on any cluster.

    Rows that share a doc_id are numbered by all their columns but maps, so the
    order in which a table is stored doesn't matter; a null doc_id counts as a
    value and comes first.  Columns of ``docs`` called shard or slot are
    replaced.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"))
    rows = rows.withColumn("id", F.struct(F.col("row.doc_id").alias("doc_id")))  # in a struct, null equals null
    ids = with_running_total(rows.groupBy("id").agg(F.count("*").alias("n")), ["id"], "n", "first")
    n = ids.agg(F.max(F.col("first") + F.col("n"))).first()[0] or 0

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    tie = F.xxhash64(*[F.col("row")[f.name] for f in rows.schema["row"].dataType if "map<" not in f.dataType.simpleString()])
    copy = F.row_number().over(Window.partitionBy("id").orderBy(tie)) - 1
    return (rows.withColumn("copy", copy).join(ids, "id")
            .withColumn("place", place(F.col("first") + F.col("copy")))
            .select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
