"""Removing passages that an earlier document already holds, found by the cores of their windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.repeats import PATHS_DDL, packed, paths, repeated
from quarry.llm.tokens import WHITE, pieces, words

#: Words of a window's core.
CORE = 5
#: Bytes of text for each bucket of cores; a bucket is compared in one task.
BUCKET = 2 << 20


def _paths(window: int, buckets: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for piece in pieces(batch.column("text")):
                found = words(piece, WHITE, fold=False)
                core, start, count, codes = paths(found.hash, found.rows, window, CORE)
                row = np.searchsorted(found.rows, start, "right") - 1
                if len(core):
                    yield packed(core, ids[piece.first + row], start - found.rows[row], count, codes, buckets)
    return run


def _repeated(window: int):
    def run(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "first", "last"), repeated(table, window, within=False), strict=True)))
    return run


def _kept(batches):
    for batch in batches:
        n, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            said = (text or b"").split()  # on the same six characters as elsewhere
            left, done = [], 0
            for span in spans or []:
                left += said[done : span["first"]]
                done = max(done, span["last"])
            left += said[done:]
            n.append(len(said))
            removed.append(len(said) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts without the passages that a document with a smaller doc_id also holds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words that stay joined by one space.  A word goes if it is
    part of ``window`` words in a row that also stand in an earlier document as
    it was before any removal.

    Neighbouring windows with the same core (the run of five words with the
    smallest hash) form a path and travel as one row, to the bucket of their
    core, where all paths through it meet.  Equal paths within a piece
    of input are combined first, so a passage that a third of all documents
    share reaches its bucket once per piece.  The coordinates that come back are
    joined with the texts.

    ``doc_id`` is a whole number; a row without one is left as it is.  Rows that
    share a doc_id count as one document: each loses the words at the places
    found in any of them.  Null texts have no words; other columns are not read;
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET + 1
    spans = (texts.where("doc_id is not null").mapInArrow(_paths(window, buckets), PATHS_DDL)
             .groupBy("bucket").applyInArrow(_repeated(window), "id long, first long, last long")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans")))
    return (texts.join(spans, texts["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_kept, f"doc_id {texts.schema[0].dataType.simpleString()}, n_words long, n_removed long, text string"))
