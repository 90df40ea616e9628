"""Hard negatives for anchors among vectors: packed R-trees of each label, searched best box first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import in_blocks, opened, packed
from quarry.session import checkpointed

#: Rows of one tree, of one of its leaves, and anchors that search it together.
TREE, LEAF, ANCHORS = 20_000, 128, 1_000


class Tree(NamedTuple):
    """Vectors in the order of their leaves; boxes in the order of a depth-first walk, each with its rows and children."""

    ids: np.ndarray
    vectors: np.ndarray
    nodes: list[tuple[int, int, list[int]]]
    low: np.ndarray
    high: np.ndarray


def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by way of floats where these hold every sum exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[-1])
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """One row per list; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tree(ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Sort-tile-recursive packing: halved at the middle of one coordinate after another, the widest spread first."""
    spread = np.argsort(-vectors.std(axis=0), kind="stable")
    order, nodes = np.arange(len(ids)), []

    def grow(first: int, last: int, depth: int) -> int:
        node, children = len(nodes), []
        nodes.append((first, last, children))
        if last - first > leaf and len(spread):
            rows = order[first:last]
            order[first:last] = rows[np.argsort(vectors[rows, spread[depth % len(spread)]], kind="stable")]
            middle = first + (last - first) // 2
            children += [grow(first, middle, depth + 1), grow(middle, last, depth + 1)]
        return node

    grow(0, len(ids), 0)
    ids, vectors = ids[order], vectors[order]
    low, high = (np.stack([side(vectors[first:last], axis=0) for first, last, _ in nodes]) for side in (np.min, np.max))
    return Tree(ids, vectors, nodes, low, high)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.lexsort((ids, -scores))[:k]
    return scores[rows], ids[rows]


def search(index: Tree, vector: np.ndarray, low: np.ndarray, high: np.ndarray, best: list, k: int, windows: list[tuple[int, int]], itself: int) -> None:
    """Add to ``best`` (scores, ids for each window) the ``k`` highest-scoring rows within each window of scores.

    ``low`` and ``high`` bound the scores inside each box.  Boxes wait in a
    queue, the highest bound first.  One is opened only if for some window it
    reaches into the window and not all of it is strictly below the k-th.
    """
    queue = [(-int(high[0]), 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        least = [max(a, int(s[-1])) if len(s) == k else a for (a, _), (s, _) in zip(windows, best, strict=True)]
        if -bound < min(least):
            return
        open_to = [w for w, (_, b) in enumerate(windows) if -bound >= least[w] and low[node] <= b]
        if not open_to:
            continue
        first, last, children = index.nodes[node]
        if children:
            for child in children:
                heapq.heappush(queue, (-int(high[child]), child))
            continue
        scores, ids = exact(index.vectors[first:last], vector), index.ids[first:last]
        for w in open_to:
            inside = np.flatnonzero((scores >= least[w]) & (scores <= windows[w][1]) & (ids != itself))
            if len(inside):
                best[w] = _best(np.append(best[w][0], scores[inside]), np.append(best[w][1], ids[inside]), k)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in trees of one label each, every tree in one row."""
    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        labels = table.column("label").to_numpy()
        cuts = np.append(np.append(0, np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            for first in range(a, b, TREE):
                yield pa.RecordBatch.from_arrays([pa.array([packed(table.slice(first, min(TREE, b - first)))], pa.binary())], ["rows"])

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= 2 * TREE:
            yield from blocks(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield from blocks(pa.Table.from_batches(waiting))


def _searched(k: int, same_label: bool, leaf: int):
    """The best rows of this task for each window of each anchor, of the anchor's label or of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best: dict[int, list] = {}
        wanted: dict[int, list[int]] = {}
        last = None
        for batch in batches:
            for rows, block in zip(batch.column("rows"), batch.column("anchors"), strict=True):
                rows, anchors = rows.as_buffer(), opened(block.as_buffer())
                if last is None or not rows.equals(last):
                    table, last = opened(rows), rows
                    label, index = table.column("label")[0].as_py(), tree(table.column("vec_id").to_numpy(), matrix(table.column("vector")), leaf)
                asking = anchors.filter(pa.array((anchors.column("label").to_numpy() == label) == same_label))
                if not len(asking):
                    continue
                width = index.vectors.shape[1]
                vectors = matrix(asking.column("vector"), width)[:, :width]
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                high = exact(up, index.high) + exact(down, index.low)
                low = exact(up, index.low) + exact(down, index.high)
                for n, (anchor, windows) in enumerate(zip(asking.column("vec_id").to_pylist(), asking.column("windows").to_pylist(), strict=True)):
                    wanted[anchor] = [w["key"] for w in windows]
                    found = best.setdefault(anchor, [(none, none)] * len(windows))
                    search(index, vectors[n], low[n], high[n], found, k, [(w["low"], w["high"]) for w in windows], anchor)
        for anchor, found in best.items():
            for key, (scores, ids) in zip(wanted[anchor], found, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ([anchor] * len(ids), [key] * len(ids), ids, scores)],
                                                 ["anchor_id", "key", "vec_id", "score"])
    return run


def _ranked(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool, leaf: int) -> DataFrame:
    """``anchor_id``, ``key`` (of the window), ``vec_id``, ``score`` and ``rank`` of the best ``k`` rows."""
    anchors = checkpointed(anchors.select("vec_id", "label", "vector", "windows"))
    blocks = checkpointed(in_blocks(anchors, anchors.count() // ANCHORS + 1, "anchors"))
    found = trees.crossJoin(blocks).mapInArrow(_searched(k, same_label, leaf), "anchor_id long, key long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   leaf: int = LEAF) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of whole
    numbers); a score is the inner product with the anchor.  An anchor's
    positives are the ``positives`` rows of its label with the highest scores.
    For each of them, the ``negatives`` highest-scoring rows of other labels
    are returned whose score is ``low`` to ``high`` percent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller vec_id.

    Vectors are spread by label and first coordinate, so a large label fills
    many trees.  Each tree meets each block of anchors, and a task keeps only
    its best rows for each anchor.

    Rows with a null vec_id, label, vector or component take no part.  Of rows
    that share a vec_id, the one with the greatest label and vector counts.
    Shorter vectors end in zeros.  Other columns are not read; without anchors,
    positives or negatives there are no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~F.exists("vector", lambda x: x.isNull()), F.lit(False))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
            .where(usable).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    rows = checkpointed(rows)
    near = ["label", F.try_element_at("vector", F.lit(1)), "vec_id"]
    trees = checkpointed(rows.repartitionByRange(*near).sortWithinPartitions(*near).mapInArrow(_trees, "rows binary"))

    anchors = rows.where(is_anchor)
    everything = F.struct(F.lit(0).cast("long").alias("key"), F.lit(-2**62).cast("long").alias("low"), F.lit(2**62).cast("long").alias("high"))
    found = _ranked(trees, anchors.withColumn("windows", F.array(everything)), positives, True, leaf)
    liked = checkpointed(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    score = F.col("positive_score")
    hundredth = lambda total: F.call_function("div", total, F.lit(100))
    window = F.struct(F.col("positive_id").alias("key"), hundredth(score * low + 99).alias("low"), hundredth(score * high).alias("high"))
    windows = liked.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _ranked(trees, anchors.join(windows, "vec_id"), negatives, False, leaf)
    return (found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(liked, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
