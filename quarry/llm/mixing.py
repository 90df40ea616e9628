"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.running import with_running_total
from quarry.session import checkpointed

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, share: float, repeats: int, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``repeats`` times its
    source's size; what is cut off goes to the others by weight.
    """
    order = Window.orderBy("source_key")
    sources = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(repeats)))
    # A source is cut once the common level (words per unit of weight) passes most / weight.  In
    # that order, the level is set by the first source that it does not cut.
    ranked = sources.withColumn("cut_at", F.col("most") / F.col("weight"))
    ahead = Window.orderBy("cut_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(ahead), F.lit(0.0)),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))))
    ranked = ranked.withColumn("level", level)
    uncut = F.when(F.col("level") <= F.col("cut_at"), F.struct("cut_at", "source_key", "level"))
    return (ranked.withColumn("level", F.min(uncut).over(whole)["level"])
            .select("source_key", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def mixed(docs: DataFrame, share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often a mix of all sources takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words to take from its source), ``times``
    (0..repeats) and ``taken`` (size * times).

    Each source is a queue of its documents in shuffled order, over again up to
    ``repeats`` times.  A document's virtual finish time is the words of its
    queue up to and with it, divided by the source's target; the mix is all
    queues sorted by finish time and cut where the budget (all targets) is used
    up, so every source comes near its target whatever its size.

    A null text has no words and is never needed for a target: it is taken with
    its neighbours in the shuffle.  A null source is a source of its own.
    Repeated rows queue one by one.  Other columns are not read; an empty table
    gives an empty result, and a source without words takes nothing.
    """
    words = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias("source_key"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffle")))
    targets = source_targets(sizes, share, repeats)
    queued = with_running_total(sizes, ["shuffle", "doc_id", "size"], "size", "ahead", by="source_key")
    queued = checkpointed(queued.join(targets, "source_key"))
    finish = [F.try_divide(F.lit(k) * F.col("source_size") + F.col("ahead") + F.col("size"), F.col("target")) for k in range(repeats)]
    timed = queued.where("size > 0 and target > 0").select("size", "doc_id", F.explode(F.array(*finish)).alias("finish"))
    budget = targets.agg(F.sum("target").alias("budget"))
    cut = (with_running_total(timed, ["finish", "doc_id", "size"], "size", "before").join(F.broadcast(budget))  # one row
           .where(F.col("before") + F.col("size") <= F.col("budget") + 0.5).agg(F.max("finish").alias("cut")))
    times = sum((F.coalesce(f <= F.col("cut"), F.lit(False)).cast("int") for f in finish), F.lit(0))
    return (queued.join(F.broadcast(cut)).withColumn("times", times)
            .select("doc_id", "source", "size", "source_size", "target", "times",
                    (F.col("size") * F.col("times")).alias("taken")))


def mixed_documents(docs: DataFrame, share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with their own columns.

    Rows that are equal in doc_id, source and number of words are taken equally often.
    """
    times = (mixed(docs, share, repeats, seed).where("times > 0")
             .groupBy(F.struct("doc_id", "source").alias("key")).agg(F.max("times").alias("times")))
    return (docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source").alias("key")).join(times, "key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
