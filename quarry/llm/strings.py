"""Removing byte strings that stand earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import GATHERED, gathered, unpacked
from quarry.llm.repeats import PATHS_DDL, by_bucket, buckets_of, firsts, packed, paths, repeated, split
from quarry.llm.tokens import BYTE, Piece, mixed, pieces
from quarry.session import checkpointed

#: Bytes of a window's core.
CORE = 20
#: Bytes of text for each bucket of cores, and for each block of documents that is looked through together.
BUCKET, BLOCK = 2 << 20, 16 << 20
#: A span of a document: its number, first byte and end; an open one also has the parts into which the windows of its core are split.
SPAN = np.dtype([("id", np.int64), ("first", np.int32), ("last", np.int32)])
OPEN = np.dtype([*SPAN.descr, ("parts", np.int32)])
#: Windows of one core that are compared in one place; those of commoner cores are split by their hashes.
WINDOWS = 500_000


def _blocks(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mixed(ids.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """Document numbers; a missing one reads as 0."""
    return batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)


def _spans(table: pa.Table, column: str, kind: np.dtype = SPAN) -> np.ndarray:
    spans = np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), kind)
    return spans[np.argsort(spans, order=["id", "first"])]


#: Bytes of text worked on at once.
PIECE = 1 << 19


def _string_paths(piece: Piece, window: int) -> tuple[np.ndarray, ...]:
    core, start, count, codes = paths(BYTE[piece.data], piece.offsets, window, CORE)
    row = np.searchsorted(piece.offsets, start, "right") - 1
    return core, row, start - piece.offsets[row], count, codes


def _looping(count: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether a path passes an equal window twice, as in text that repeats itself at once."""
    ordered = np.sort(codes)
    twice = np.flatnonzero(np.isin(codes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    path = np.repeat(np.arange(len(count)), count)[twice]
    rows, first = firsts(codes[twice], path)
    loops = np.zeros(len(count), bool)
    loops[path[rows][1:][(np.diff(path[rows]) == 0) & (np.diff(codes[twice][rows]) == 0)]] = True
    return loops


def _outlines(window: int, buckets: int):
    """Each path's core and a hash of all its windows; a looping path has a negative length."""
    def run(batches):
        for batch in batches:
            ids, known = _ids(batch), batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text"), PIECE):
                core, row, start, count, codes = _string_paths(piece, window)
                row += piece.first
                if not known[row].any():
                    continue
                outline = np.add.reduceat(mixed(codes + np.uint64(1)), np.cumsum(count) - count)
                count = np.where(_looping(count, codes), -count, count)
                out = {"bucket": [], "paths": []}
                bucket = buckets_of(core, buckets)
                bucket[~known[row]] = -1
                for rows in by_bucket(bucket):
                    if bucket[rows[0]] >= 0:
                        out["bucket"].append(int(bucket[rows[0]]))
                        out["paths"].append(b"".join(x[rows].tobytes() for x in (core, outline, ids[row], start.astype(np.int32), count.astype(np.int32))))
                yield pa.RecordBatch.from_pydict(out, pa.schema([("bucket", pa.int64()), ("paths", pa.binary())]))
    return run


def _sorted_out(window: int, blocks: int, together: int):
    """Paths equal to an earlier one repeat as a whole.  The first of each kind are open where a core has several kinds, or where they loop."""
    def run(table: pa.Table) -> pa.Table:
        parts = []
        for data in table.column("paths").to_pylist():
            n = len(data) // 32
            parts.append([np.frombuffer(data, kind, n, at * n) for kind, at in ((np.uint64, 0), (np.uint64, 8), (np.int64, 16), (np.int32, 24), (np.int32, 28))])
        core, outline, doc, start, count = map(np.concatenate, zip(*parts, strict=True))
        rows, first = firsts(mixed(core) ^ outline, doc, start)
        again = np.zeros(len(core), bool)
        again[rows] = rows != first
        heads = np.flatnonzero(~again)
        _, at, kinds = np.unique(core[heads], return_inverse=True, return_counts=True)
        contested = np.zeros(len(core), bool)
        contested[heads] = (kinds[at] > 1) | (count[heads] < 0)
        spans = np.zeros(len(core), OPEN)
        spans["id"], spans["first"], spans["last"] = doc, start, start + np.abs(count) - 1 + window
        spans["parts"][heads] = np.bincount(at, np.abs(count[heads]))[at] // together + 1
        out = {"block": [], "known": [], "open": []}
        kept = np.flatnonzero(again | contested)
        block = _blocks(doc[kept], blocks)
        for rows in by_bucket(block):
            chosen = kept[rows]
            out["block"].append(int(block[rows[0]]))
            out["known"].append(spans[list(SPAN.names)][chosen[again[chosen]]].astype(SPAN).tobytes())
            out["open"].append(spans[chosen[contested[chosen]]].tobytes())
        return pa.table(out, pa.schema([("block", pa.int64()), ("known", pa.binary()), ("open", pa.binary())]))
    return run


def _opened(window: int, buckets: int):
    """All windows of the open paths of a block."""
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        spans = _spans(found, "open", OPEN)
        wanted = mixed(spans["id"].astype(np.uint64)) + spans["first"].astype(np.uint64)
        order = np.argsort(wanted)
        wanted, parts = wanted[order], spans["parts"][order]
        out = []
        for batch in unpacked(docs) if len(spans) else ():
            batch = batch.filter(pa.array(np.isin(_ids(batch), spans["id"])))
            ids = _ids(batch)
            for piece in pieces(batch.column("text"), PIECE):
                core, row, start, count, codes = _string_paths(piece, window)
                doc = ids[piece.first + row]
                asked = mixed(doc.astype(np.uint64)) + start.astype(np.uint64)
                at = np.minimum(np.searchsorted(wanted, asked), len(wanted) - 1)
                use = wanted[at] == asked
                if use.any():
                    out.append(packed(*split(core[use], doc[use], start[use], count[use], codes[np.repeat(use, count)], parts[at[use]]), buckets))
        return pa.Table.from_batches(out, out[0].schema) if out else pa.table({"bucket": pa.array([], pa.int64()), "asked": pa.array([], pa.int32()), "paths": pa.array([], pa.binary()), "codes": pa.array([], pa.binary())})
    return run


def _compared(window: int, blocks: int):
    def run(table: pa.Table) -> pa.Table:
        doc, first, last = repeated(table, window, within=True)
        spans = np.zeros(len(doc), SPAN)
        spans["id"], spans["first"], spans["last"] = doc, first, last
        block, out = _blocks(doc, blocks), {"block": [], "known": []}
        for rows in by_bucket(block):
            out["block"].append(int(block[rows[0]]))
            out["known"].append(spans[rows].tobytes())
        return pa.table(out, pa.schema([("block", pa.int64()), ("known", pa.binary())]))
    return run


def _kept(docs: pa.Table, found: pa.Table) -> pa.Table:
    spans = _spans(found, "known")
    out = {"doc_id": [], "n_bytes": [], "spans": [], "kept": []}
    for batch in unpacked(docs):
        ids, known = _ids(batch), batch.column("doc_id").is_valid().to_pylist()
        begin, end = np.searchsorted(spans["id"], ids), np.searchsorted(spans["id"], ids, "right")
        for doc_id, text, has_id, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), known, begin, end, strict=True):
            text, runs = text or b"", []
            for first, last in zip(spans["first"][a:b].tolist(), spans["last"][a:b].tolist(), strict=True) if has_id else ():
                if runs and first <= runs[-1]["last"]:
                    runs[-1]["last"] = max(last, runs[-1]["last"])
                else:
                    runs.append({"first": first, "last": last})
            cuts = [0, *(x for r in runs for x in (r["first"], r["last"])), len(text)]
            for name, value in zip(out, (doc_id, len(text), runs, b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True))), strict=True):
                out[name].append(value)
    return pa.table([pa.array(out["doc_id"], pa.int64()), pa.array(out["n_bytes"], pa.int64()),
                     pa.array(out["spans"], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(out["kept"], pa.binary())], list(out))


def without_repeated_strings(docs: DataFrame, window: int = 100, together: int = WINDOWS) -> DataFrame:
    """Texts, as UTF-8 bytes, without what stands earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (first
    byte and end of each run that goes) and ``kept`` (the bytes that stay).  A
    byte goes if it is part of a string of ``window`` bytes that also starts
    earlier, in a document with a smaller doc_id or further ahead in the same
    one.  Strings are compared as they were before any removal.

    1. Neighbouring strings with the same core (the 20 bytes inside them with
       the smallest hash) form a path, and all paths through a core meet in its
       bucket as one row each.  Paths equal to an earlier one go as a whole.
    2. Where different paths share a core, the texts are read again for the
       single strings of the first path of each kind, and these are compared,
       at most about ``together`` of one core in one place.
    3. The spans found are joined with the texts.

    ``doc_id`` is a whole number; a row without one is left as it is.  Rows that
    share a doc_id count as one document: each loses the bytes at the places
    found in any of them.  A null text counts as empty; other columns are not
    read; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, blocks = size // BUCKET + 1, size // BLOCK + 1
    by_block = texts.mapInArrow(gathered(lambda batch: _blocks(_ids(batch), blocks)), GATHERED).groupBy("block")
    found = checkpointed(texts.mapInArrow(_outlines(window, buckets), "bucket long, paths binary")
                         .groupBy("bucket").applyInArrow(_sorted_out(window, blocks, together), "block long, known binary, open binary"))
    more = (by_block.cogroup(found.select("block", "open").groupBy("block")).applyInArrow(_opened(window, buckets), PATHS_DDL)
            .groupBy("bucket").applyInArrow(_compared(window, blocks), "block long, known binary"))
    spans = found.select("block", "known").union(more).toDF("block", "known")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _kept, "doc_id long, n_bytes long, spans array<struct<first: int, last: int>>, kept binary")
