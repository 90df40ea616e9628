"""Finding benchmark passages in training text with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A list of terms is sent whole to every task only up to this many terms; longer ones are joined by shuffling.
BROADCAST_TERMS = 500_000
#: More words than any text has.
FAR = 1 << 30


def words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and characters beyond ASCII; none for null."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.filter(split, lambda w: w != "")


def _few(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _shortest(places: Column, n: Column) -> Column:
    """Words in the shortest stretch with all terms 0 to n - 1, by their places (at, k) in order; FAR or more if there is none."""
    def step(state: Column, place: Column) -> Column:
        last = F.transform(state["last"], lambda at, k: F.when(k == place["k"], place["at"]).otherwise(at))
        return F.struct(last.alias("last"), F.least(state["least"], place["at"] + 1 - F.array_min(last)).alias("least"))
    start = F.struct(F.array_repeat(F.lit(-FAR), n).alias("last"), F.lit(FAR).alias("least"))
    return F.aggregate(places, start, step, lambda state: state["least"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: int = 30) -> DataFrame:
    """Where items of ``benchmark`` (item_id, text) stand in ``docs`` (doc_id, text).

    Returns one row per input document: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an exact occurrence of ``window`` consecutive item words, or
    of a whole shorter item), ``items`` (sorted item_ids, as strings, with such
    an occurrence) and ``near_items`` (those whose three rarest words stand
    together, in any order, in a stretch at most ``near`` words longer than the
    shortest one in the item).  Rarest are those of the item's words that occur
    in ``docs`` least often, but do occur; an item with fewer than three of them
    is near nothing, unless it has no other words.

    The corpus is read for how often each benchmark word occurs, and then for
    the positions of the rarest ones: the two rarest words of each window, and
    three of each item.  A position minus the word's offset in its item gives
    where the item would begin; a window is looked up in the text only where
    both of its rarest words agree on that.

    Null texts have no words, items without words match nothing, a null item_id
    reads as ''.  Rows that share doc_id and text get equal results.  Other
    columns are not read; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"))
    items = checkpointed(benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("item"))
        .where(F.size("item") > 0).distinct().withColumn("item_no", F.xxhash64("item_id", "item")))
    item_terms = items.select("item_no", F.posexplode("item").alias("offset", "term"))
    spoken = texts.select("doc", F.posexplode(words(F.col("text"))).alias("pos", "term"))

    counts = checkpointed(spoken.join(_few(item_terms.select("term").distinct()), "term").groupBy("term").count())
    ranked = (item_terms.join(counts, "term", "left").fillna(0, ["count"])
              .groupBy("item_no").agg(F.sort_array(F.collect_list(F.struct("offset", "term", "count"))).alias("terms")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("terms") - window, F.lit(0)))
    rarest = F.transform(starts, lambda s: F.struct(s.alias("start"), F.array_sort(F.transform(
        F.slice("terms", s + 1, window), lambda t: F.struct(t["count"].alias("count"), t["offset"].alias("offset")))).alias("by_count")))
    windows = checkpointed(
        ranked.select("item_no", F.explode(rarest).alias("w"))
        .where(F.col("w.by_count")[0]["count"] > 0)  # else one of its words occurs nowhere
        .select("item_no", "w.start", F.transform(F.slice("w.by_count", 1, 2), lambda t: t["offset"]).alias("rarest")))
    item_rarest = checkpointed(
        ranked.withColumn("n", F.least(F.size(F.array_distinct("terms.term")), F.lit(3)))
        .withColumn("three", F.slice(F.array_sort(F.array_distinct(F.transform(
            F.filter("terms", lambda t: t["count"] > 0), lambda t: F.struct(t["count"].alias("count"), t["term"].alias("term"))))), 1, 3)["term"])
        .where(F.size("three") == F.col("n"))
        .withColumn("places", F.transform("terms", lambda t: F.struct(t["offset"].alias("at"), (F.array_position("three", t["term"]) - 1).alias("k"))))
        .select("item_no", "n", (_shortest(F.col("places"), F.col("n")) + near).alias("reach"), F.posexplode("three").alias("k", "term")))

    used = (windows.select("item_no", F.explode("rarest").alias("offset")).distinct().join(item_terms, ["item_no", "offset"]))
    wanted = used.select("term").union(item_rarest.select("term")).distinct()
    postings = checkpointed(spoken.join(_few(wanted), "term"))

    aligned = (postings.join(_few(used), "term")
               .groupBy("doc", "item_no", (F.col("pos") - F.col("offset")).alias("begin"))
               .agg(F.collect_set("offset").alias("found")))
    places = (aligned.join(_few(windows), "item_no").where(F.size(F.array_except("rarest", "found")) == 0)
              .groupBy("doc", "item_no", "begin").agg(F.collect_set("start").alias("starts"))
              .join(_few(items), "item_no").select("doc", "item_id", "item", "begin", "starts"))

    neighbours = (postings.join(_few(item_rarest), "term").groupBy("doc", "item_no", "n", "reach")
                  .agg(F.array_sort(F.collect_list(F.struct(F.col("pos").alias("at"), "k"))).alias("places"))
                  .where(_shortest(F.col("places"), F.col("n")) <= F.col("reach"))
                  .join(_few(items), "item_no").select("doc", F.col("item_id").alias("near_id")))

    found = (places.unionByName(neighbours, allowMissingColumns=True).groupBy("doc")
             .agg(F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("item_id", "item", "begin", "starts"))).alias("places"),
                  F.array_sort(F.collect_set("near_id")).alias("near_items")))

    def verified(place: Column) -> Column:
        length = F.least(F.size(place["item"]), F.lit(window))
        first = lambda s: place["begin"] + s
        same = F.filter(place["starts"], lambda s: (first(s) >= 0) & (
            F.slice("words", F.greatest(first(s), F.lit(0)) + 1, length) == F.slice(place["item"], s + 1, length)))
        return F.transform(same, lambda s: F.struct(place["item_id"].alias("item_id"), F.sequence(first(s), first(s) + length - 1).alias("hit")))

    none = F.array().cast("array<string>")
    return (texts.join(found, "doc", "left").withColumn("words", words(F.col("text")))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "near_items",
                    F.flatten(F.transform("places", verified)).alias("hits"))
            .select("doc_id", "n_words",
                    F.coalesce(F.size(F.array_distinct(F.flatten("hits.hit"))), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct("hits.item_id")), none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items")))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with their own columns."""
    hit = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select(F.struct("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("id")).join(hit, "id", "left_anti").select("row.*")
