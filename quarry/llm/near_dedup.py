"""Near-duplicate documents by HyperMinHash sketches, confirmed on their whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.components import components
from quarry.llm.tokens import STEP, WHITE, grams, mixed, pieces, words
from quarry.session import checkpointed

#: A sketch has BANDS * ROWS registers.  Two sets that are 0.8 alike share no band once in 300,000 pairs.
BANDS, ROWS = 32, 5
#: Sets up to this size leave most registers empty and would be missed more often; they meet at their rarest shingles, without misses.
SMALL = 64
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Chance that two different minima of sets of like size leave the same register.
COLLISION = 0.17 / 2**MANTISSA
#: A pair is left out before its sets are compared if its estimate is this far (5 standard deviations) too low.
MARGIN = 0.16
#: Shingles on each side of a block in which documents are compared with many others.
BLOCK = 1_000_000

_BOUNDS = np.arange(REGISTERS + 1, dtype=np.uint64) * np.uint64(2**64 // REGISTERS)
_BOUNDS[-1] = 2**64 - 1
#: For each register, all registers in an order of its own: where it borrows from when it is empty.
_LENDERS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``length`` words (of all its words, if fewer)."""
    for piece in pieces(texts):
        found = words(piece, WHITE, fold=True)
        runs = grams(found.hash, length)
        for first, last in zip(found.rows[:-1], found.rows[1:], strict=True):
            if last - first >= length:
                yield np.unique(runs[first : last - length + 1])
            else:
                yield grams(found.hash[first:last], max(1, last - first))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A register per bucket: leading zeros and first bits of the smallest hash in it, as 16 bits."""
    at = np.searchsorted(shingles, _BOUNDS[:-1])
    low = shingles[np.minimum(at, len(shingles) - 1)]
    full = (at < len(shingles)) & (low < _BOUNDS[1:]) & (low >= _BOUNDS[:-1])
    # A float keeps just these: its exponent counts the leading zeros, its fraction has the bits after them.
    value = (low - _BOUNDS[:-1] + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    out = (value - np.uint64(1023 << MANTISSA)).astype(np.uint16)
    if not full.all():
        empty = np.flatnonzero(~full)
        lender = _LENDERS[empty, full[_LENDERS[empty]].argmax(axis=1)]
        out[empty] = out[lender] + lender.astype(np.uint16)
    return out


#: Documents with equal sets are equal in these.
SAME = ["n_shingles", "one", "two"]


def _digest(shingles: np.ndarray) -> tuple[int, int, int]:
    one, two = (int(mixed(x).sum(dtype=np.uint64).view(np.int64)) if len(x) else 0 for x in (shingles + STEP, shingles ^ STEP))
    return len(shingles), one, two


def _features(length: int, percent: int):
    def run(batches):
        for batch in batches:
            n, one, two, registers, small = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), length):
                for column, value in zip((n, one, two), _digest(s), strict=True):
                    column.append(value)
                registers.append(sketch(s).tobytes() if len(s) > SMALL else None)
                small.append(s.view(np.int64) if percent * len(s) <= 100 * SMALL else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(registers, pa.binary()), pa.array(small, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", *SAME, "sketch", "small"])
    return run


def _bands(batches):
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.full(registers.shape[:2], 1, np.uint64) * np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mixed(keys * STEP + registers[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), batch.column("id").take(pa.array(np.repeat(np.arange(len(registers)), BANDS)))], ["band", "id"])


def _sets(length: int):
    def run(batches):
        for batch in batches:
            found = [(*_digest(s), s.tobytes()) for s in shingle_sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], [*SAME, "shingles"])
    return run


def _rare(small: DataFrame, percent: int) -> DataFrame:
    """``band`` and ``id`` of the rarest shingles of small sets: so many that any set alike to one holds one of them."""
    every = small.select("id", "n_shingles", F.explode("small").alias("band"))
    ranked = every.join(every.groupBy("band").count(), "band").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "band"))).alias("rare"), F.first("n_shingles").alias("n"))
    return ranked.select(F.explode(F.slice("rare", 1, F.col("n") - F.floor((F.col("n") * percent + 99) / 100).cast("int") + 1)["band"]).alias("band"), "id")


@F.pandas_udf(DoubleType())
def estimated(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of two sets by their sketches, less what equal registers of different minima add; 1 if one has no sketch."""
    out, known = np.ones(len(a)), (a.notna() & b.notna()).to_numpy()
    x, y = (np.frombuffer(b"".join(s[known]), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    out[known] = ((x == y).mean(axis=1) - COLLISION) / (1 - COLLISION)
    return pd.Series(out)


def _alike(percent: int):
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)
    return alike


def _linked(percent: int):
    """One link from each asking document to each component, other than its own, that it is alike to."""
    def run(asking: pa.Table, others: pa.Table) -> pa.Table:
        a, b = [], []
        if len(asking) and len(others):
            sets = [np.frombuffer(s, np.uint64) for s in others.column("shingles").to_pylist()]
            size, every = np.array([len(s) for s in sets]), np.concatenate(sets)
            order = np.argsort(every, kind="stable")
            every, holder = every[order], np.repeat(np.arange(len(sets)), size)[order]
            ids, roots = others.column("id").to_pylist(), np.array(others.column("root").to_pylist())
            held, place = np.concatenate([[0], np.cumsum(size)]), np.concatenate(sets)
            for own, root, shingles in zip(*(asking.column(c).to_pylist() for c in ("id", "root", "shingles")), strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                first, last = np.searchsorted(every, shingles), np.searchsorted(every, shingles, "right")
                # Whatever is alike to this one holds one of its rarest shingles, so only their holders are looked at.
                rare = np.argsort(last - first, kind="stable")[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
                near = np.unique(np.concatenate([holder[i:j] for i, j in zip(first[rare], last[rare], strict=True)]))
                near = near[(roots[near] != root) & (100 * np.minimum(size[near], len(shingles)) >= percent * np.maximum(size[near], len(shingles)))]
                if not len(near):
                    continue
                n = size[near]
                theirs = place[np.repeat(held[near] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                common = np.add.reduceat(shingles[np.minimum(np.searchsorted(shingles, theirs), len(shingles) - 1)] == theirs, np.cumsum(n) - n, dtype=np.int64)
                alike = near[100 * common >= percent * (len(shingles) + n - common)]
                for k in alike[np.unique(roots[alike], return_index=True)[1]]:
                    a.append(own)
                    b.append(ids[k])
        return pa.table([pa.array(a, others.schema.field("id").type), pa.array(b, others.schema.field("id").type)], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Sets are the distinct runs of ``length`` words, A-Z in lower case.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links) and ``kept`` (it is that one).

    1. Documents with equal sets become one, whatever their number.
    2. The rest meet where a band of their sketches is equal.  Each such bucket
       has a centre, the member that meets most others, and everyone else is
       compared with it alone.  This joins nearly all of a large group of copies
       without pairing them.
    3. A link that is still missing has an end outside its centre's component.
       Those few are compared, in blocks, with all others that met the centre.

    Every link is confirmed on the whole sets.  A text without words, or null,
    has an empty set and links with nothing.  Rows that share a doc_id and text
    get equal results; rows that share only a doc_id are told apart.  A row
    without doc_id links like any other but never leads a group; a group of
    only such rows has a null ``component_id`` and keeps them all.  Other
    columns are not read; an empty table gives an empty result.
    """
    return _grouped(docs, length, percent).drop("text_hash")


def _grouped(docs: DataFrame, length: int, percent: int) -> DataFrame:
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    features = checkpointed(texts.mapInArrow(_features(length, percent), (
        f"doc_id {key}, text_hash long, n_shingles long, one long, two long, sketch binary, small array<long>")))
    classes = checkpointed(features.where("n_shingles > 0").groupBy(*SAME).agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("small").alias("small"))
                           .withColumn("id", F.monotonically_increasing_id()))
    bands = (classes.where(F.col("n_shingles") > SMALL).select("id", "sketch").mapInArrow(_bands, "band long, id long")
             .union(_rare(classes.where("small is not null"), percent)))
    shared = checkpointed(bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band"))

    met = classes.join(shared.select("id").distinct(), "id").select("id", *SAME, F.struct("doc_id").alias("row"))  # in a struct, null equals null
    sets = (texts.withColumn("row", F.struct("doc_id")).join(met.select("row").distinct(), "row", "left_semi").select("text")
            .mapInArrow(_sets(length), "n_shingles long, one long, two long, shingles binary").groupBy(*SAME).agg(F.first("shingles").alias("shingles")))
    sets = checkpointed(sets.join(met, SAME).select("id", "shingles"))
    sketches = classes.select("id", "sketch")

    def side(table: DataFrame, name: str, value: str) -> DataFrame:
        return table.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = (pairs.distinct().join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b")
                  .where(estimated("sketch_a", "sketch_b") >= percent / 100 - MARGIN).select("a", "b"))
        return (likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
                .where(_alike(percent)("shingles_a", "shingles_b")).select("a", "b"))

    sizes = shared.groupBy("band").agg(F.count("*").alias("n"))
    met_by = shared.join(sizes, "band").groupBy("id").agg(F.sum("n").alias("met"))
    centres = shared.join(met_by, "id").groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("centre"))
    around = checkpointed(shared.join(centres, "band").select("id", "centre").distinct())
    links = checkpointed(confirmed(around.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))))

    rooted = (around.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
              .join(classes.select("id", "n_shingles"), "id"))
    main = F.max(F.when(F.col("id") == F.col("centre"), F.col("root")))
    groups = rooted.groupBy("centre").agg(main.alias("main"), F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n_shingles").alias("all"))
    rooted = checkpointed(rooted.join(groups.where("low != high"), "centre").withColumn("outside", ~F.col("root").eqNullSafe(F.col("main"))))
    outside = rooted.where("outside").groupBy("centre").agg(F.sum("n_shingles").alias("some"))
    cut = lambda total: F.floor(F.col(total) / BLOCK) + 1
    rooted = (rooted.join(outside, "centre").withColumn("own", F.xxhash64("id")).withColumn("rows", cut("some")).withColumn("columns", cut("all"))
              .join(sets, "id"))
    block = ["centre", "row", "column"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = rooted.where("outside").select("centre", F.pmod("own", "rows").alias("row"), every("columns").alias("column"), "id", "root", "shingles")
    others = rooted.select("centre", every("rows").alias("row"), F.pmod("own", "columns").alias("column"), "id", "root", "shingles").toDF(*asking.columns)
    links = links.union(asking.groupBy(*block).cogroup(others.groupBy(*block)).applyInArrow(_linked(percent), "a long, b long"))
    grouped = checkpointed(classes.select(*SAME, "id", "doc_id").join(components(links).withColumnRenamed("node", "id"), "id", "left")
                           .select(*SAME, "doc_id", F.coalesce("root", "id").alias("root")))
    leaders = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (features.select("doc_id", "text_hash", *SAME).join(grouped.join(leaders, "root").select(*SAME, "component_id"), SAME, "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group of near duplicates, and all others, with their own columns."""
    gone = _grouped(docs, length, percent).where("not kept").select(F.struct("doc_id", "text_hash").alias("id")).distinct()
    own = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return docs.select(F.struct("*").alias("row"), own.alias("id")).join(gone, "id", "left_anti").select("row.*")
