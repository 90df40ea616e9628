"""Ranked word search: documents share the paths of a tree by their commonest terms, and every item searches it depth first."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.blocks import in_blocks, opened, packed
from quarry.llm.tokens import PUNCTUATION, Piece, pieces, words
from quarry.session import checkpointed

#: A branch of this many documents is not split further, by default; nor is one whose documents share this many terms.
LEAF, DEPTH = 64, 24
#: Bytes of text in one tree, and terms of the items that search it together.
PACK, TOGETHER = 8 << 20, 200_000
#: Different terms that a task counts before it passes them on.
COUNTED = 4_000_000


def terms_of(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and occurrences of each distinct term of each row, and the terms of each row with repeats."""
    found = words(piece, PUNCTUATION, fold=True)
    n = np.diff(found.rows)
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((found.hash, row))
    row, term = row[order], found.hash[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[: len(row)])
    return row[new], term[new], np.diff(np.append(new, len(row))), n


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term; under the null term, documents with any and all their terms."""
    def summed(found):
        terms, at = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
        return terms, np.bincount(at, np.concatenate([n for _, n in found]), len(terms)).astype(np.int64)

    def out(terms, docs, total):
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(docs, pa.int64()), pa.array(total, pa.int64())], ["term", "docs", "total"])

    found, size = [], 0
    for batch in batches:
        for piece in pieces(batch.column("text")):
            _, term, _, n = terms_of(piece)
            yield out([None], [int((n > 0).sum())], [int(n.sum())])
            found.append(np.unique(term, return_counts=True))
            size += len(found[-1][0])
            if size > COUNTED:
                found = [summed(found)]
                size = len(found[0][0])
            if size > COUNTED // 2 and len(found) == 1:
                yield out(found[0][0].view(np.int64), found[0][1], np.zeros(size, np.int64))
                found, size = [], 0
    if found:
        terms, docs = summed(found)
        yield out(terms.view(np.int64), docs, np.zeros(len(terms), np.int64))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for piece in pieces(batch.column("text")):
            row, term, times, n = terms_of(piece)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(first + row)), pa.array(term.view(np.int64)), pa.array(times.astype(np.int64))],
                                             ["item", "term", "times"])
            first += len(n)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their terms, many in one row."""
    for batch in batches:
        first = 0
        for piece in pieces(batch.column("text"), PACK):
            row, term, tf, n = terms_of(piece)
            ends = pa.array(np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int64))
            docs = pa.table([batch.column("doc_id").slice(first, len(n)), pa.array(n), pa.LargeListArray.from_arrays(ends, pa.array(term)),
                             pa.LargeListArray.from_arrays(ends, pa.array(tf))], ["doc_id", "n", "terms", "tf"])
            first += len(n)
            yield pa.RecordBatch.from_arrays([pa.array([packed(docs)], pa.binary())], ["docs"])


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight: more for more occurrences, less for longer documents."""
    return 1_000_000_000 * tf // (1_000 * tf + 8 * m)


class Tree(NamedTuple):
    """Documents in the order of their paths, and branches in the order of a depth-first walk.

    docs: the row of each document; begin: where its terms begin in term and
    gains; nodes: first and last document and the children of each branch;
    high: the most that each term can add in a branch, by its largest count and
    the shortest document there.
    """

    docs: np.ndarray
    begin: np.ndarray
    term: np.ndarray
    gains: np.ndarray
    nodes: list[tuple[int, int, list[int]]]
    high: np.ndarray


def tree(doc: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, n_terms: int, leaf: int = LEAF) -> Tree:
    """A tree of documents given as (doc, term, tf), in order of doc; ``m`` holds the length factor of every doc."""
    rank = np.argsort(np.argsort(-np.bincount(term, minlength=n_terms), kind="stable"))
    order = np.lexsort((rank[term], doc))
    term, tf = term[order], tf[order]
    docs, begin, count = np.unique(doc, return_index=True, return_counts=True)
    place = np.arange(len(doc)) - np.repeat(begin, count)
    owner, shallow = np.repeat(np.arange(len(docs)), count), place < DEPTH
    path = np.full((len(docs), DEPTH), -1)
    path[owner[shallow], place[shallow]] = rank[term[shallow]]
    along = np.lexsort(path.T[::-1])

    docs, path, old, count = docs[along], path[along], begin[along], count[along]
    begin = np.append(0, np.cumsum(count))
    moved = np.repeat(old - begin[:-1], count) + np.arange(begin[-1])
    term, tf, owner = term[moved], tf[moved], np.repeat(np.arange(len(docs)), count)
    nodes: list[tuple[int, int, list[int]]] = []

    def grow(first: int, last: int, depth: int) -> int:
        node, children = len(nodes), []
        nodes.append((first, last, children))
        while last - first > leaf and depth < DEPTH:
            cuts = np.flatnonzero(np.diff(path[first:last, depth])) + first + 1
            depth += 1
            if len(cuts):
                begun = first
                for cut, after in zip(cuts, [*cuts[1:], last], strict=True):
                    if after - begun > leaf:  # small neighbours share a branch
                        children.append(grow(begun, int(cut), depth))
                        begun = int(cut)
                children.append(grow(begun, last, depth))
                break
        return node

    grow(0, len(docs), 0)
    leaves = [k for k, (_, _, children) in enumerate(nodes) if not children]
    branch = np.repeat(leaves, [nodes[k][1] - nodes[k][0] for k in leaves])
    most, least = np.zeros((len(nodes), n_terms), np.int64), np.full(len(nodes), np.iinfo(np.int64).max)
    np.maximum.at(most, (branch[owner], term), tf)
    np.minimum.at(least, branch, m[docs])
    for k in reversed(range(len(nodes))):
        if children := nodes[k][2]:
            most[k], least[k] = most[children].max(axis=0), least[children].min()
    return Tree(docs, begin, term, gain(tf, m[docs][owner]), nodes, gain(most, np.minimum(least, 1 << 50)[:, None]))


def search(index: Tree, terms: np.ndarray, weights: np.ndarray, best: list[tuple], ids: list, k: int) -> list[tuple]:
    """``best`` (score below zero, id), ascending, with what the tree has to add to it.

    A branch is left out if even a document with its largest counts and its
    shortest length would score less than the k-th found so far.
    """
    every = np.zeros(index.high.shape[1], np.int64)
    every[terms] = weights
    stack = [(1 << 62, 0)]
    while stack:
        bound, node = stack.pop()
        least = -best[-1][0] if len(best) == k else 1
        if bound < least:
            continue
        first, last, children = index.nodes[node]
        if children:
            bounds = index.high[np.ix_(children, terms)] @ weights
            stack += [(int(bounds[c]), children[c]) for c in np.argsort(bounds, kind="stable")]
            continue
        a, b = index.begin[first], index.begin[last]
        scores = np.add.reduceat(every[index.term[a:b]] * index.gains[a:b], index.begin[first:last] - a)
        found = np.flatnonzero(scores >= least)
        if len(found):
            best = sorted(best + [(-int(scores[d]), ids[index.docs[first + d]]) for d in found])[:k]
    return best


def _searched(docs_with_terms: int, all_terms: int, k: int, id_type: pa.DataType, leaf: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {}
        for batch in batches:
            for pack, block in zip(batch.column("docs"), batch.column("items"), strict=True):
                docs, items = opened(pack.as_buffer()), opened(block.as_buffer()).combine_chunks()
                wanted = items.column("terms").combine_chunks()
                known, at = np.unique(wanted.values.field("term").to_numpy().view(np.uint64), return_inverse=True)
                weights, ends = wanted.values.field("weight").to_numpy(), wanted.offsets.to_numpy()
                n, terms = docs.column("n").to_numpy(), docs.column("terms").combine_chunks()
                every, doc = terms.values.to_numpy(), np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
                term = np.minimum(np.searchsorted(known, every), len(known) - 1)
                held = np.flatnonzero(known[term] == every)
                if not len(held):
                    continue
                m = 25 + 75 * n * docs_with_terms // all_terms
                tf = docs.column("tf").combine_chunks().values.to_numpy()[held]
                index = tree(doc[held], term[held], tf, m, len(known), leaf)
                ids = [(doc_id is not None, 0 if doc_id is None else doc_id) for doc_id in docs.column("doc_id").to_pylist()]  # null first
                for item, a, b in zip(items.column("item").to_pylist(), ends[:-1], ends[1:], strict=True):
                    best[item] = search(index, at[a:b], weights[a:b], best.get(item, []), ids, k)
        found = [(item, doc if given else None, -score) for item, rows in best.items() for score, (given, doc) in rows]
        item, doc, score = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(doc, id_type), pa.array(score, pa.int64())], ["item", "doc_id", "score"])
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, leaf: int = LEAF) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term is a run of letters, digits and characters beyond ASCII, A-Z in
    lower case.  Rare terms weigh more; repeats in a document count less and
    less, and less in long documents.  All but the weights' logarithm is
    integer arithmetic, so results don't depend on how the data are split.

    1. Every task counts the terms of its documents; the counts of the items'
       terms give their weights.
    2. Documents are packed, some thousands in one row, and every pack meets
       every block of items.  There the documents' counts of the items' terms
       form a tree, which each item searches with the best scores its task
       has seen so far.

    A null text has no terms; documents without terms count nowhere.  Rows
    that repeat an item's id and text count once, other texts under one id are
    ranked each for itself.  Documents that repeat are all ranked; equal
    scores go by doc_id, null first.  Other columns are not read.  Without
    documents or items the result is empty.
    """
    items = checkpointed(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()))
    counts = docs.select("text").mapInArrow(_counts, "term long, docs long, total long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("total").alias("total"))
    wanted = items.select("item", "text").mapInArrow(_item_terms, "item long, term long, times long")
    asked = wanted.select("term").union(docs.sparkSession.range(1).select(F.lit(None).cast("long").alias("term"))).distinct()
    counts = checkpointed(counts.join(asked, counts["term"].eqNullSafe(asked["term"]), "left_semi"))
    n, total = counts.where("term is null").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("docs") + 1))).cast("long")
    weighted = (wanted.join(counts.select("term", weight.alias("weight")), "term").groupBy("item")
                .agg(F.collect_list(F.struct("term", (F.col("weight") * F.col("times")).alias("weight"))).alias("terms")))
    weighted = checkpointed(weighted)
    size = weighted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = checkpointed(in_blocks(weighted, size // TOGETHER + 1, "items"))
    packs = docs.select("doc_id", "text").mapInArrow(_packs, "docs binary")
    key = docs.select("doc_id").schema
    found = packs.crossJoin(blocks).mapInArrow(_searched(n, max(1, total), k, to_arrow_type(key[0].dataType), leaf),
                                               f"item long, doc_id {key[0].dataType.simpleString()}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))
