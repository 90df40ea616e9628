"""Meeting points for equal windows (runs of words or bytes) of different texts.

A window's core is the run inside it with the smallest hash, so equal windows
have equal cores.  Neighbouring windows with the same core form a path.  Paths
travel to the bucket of their core, where all windows equal to theirs arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quarry.llm.tokens import grams, mixed, sliding_min

#: Windows of a bucket that are compared at a time.
TOGETHER = 1_000_000
PATHS = pa.schema([("bucket", pa.int64()), ("asked", pa.int32()), ("paths", pa.binary()), ("codes", pa.binary())])
PATHS_DDL = "bucket long, asked int, paths binary, codes binary"


def paths(hashes: np.ndarray, rows: np.ndarray, window: int, core: int) -> tuple[np.ndarray, ...]:
    """Core, first window and number of windows of each path, and the hash of every window in their order."""
    n = max(0, len(hashes) - window + 1)
    least = sliding_min(grams(hashes, core), window - core + 1)[:n]
    whole = np.flatnonzero(np.arange(n) + window <= np.repeat(rows[1:], np.diff(rows))[:n])
    least = least[whole]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(whole) > 1))[: len(whole)])
    return least[first], whole[first], np.diff(np.append(first, len(whole))), grams(hashes, window)[whole]


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Even shares of the range of hashes, in its order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_bucket(bucket: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of each bucket, in their order."""
    order = np.argsort(bucket, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)) if len(order) else iter(())


def firsts(same: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by ``same`` and then ``order``, and for each of them the first row like it."""
    rows = np.lexsort((*order[::-1], same))
    leads = np.append(True, same[rows][1:] != same[rows][:-1])[: len(rows)]
    return rows, rows[np.flatnonzero(leads)[np.cumsum(leads) - 1]]


def split(core: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, codes: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same windows, those of cores in several parts as paths of their own.

    A window's part follows from its hash and takes the core's place, so equal
    windows still meet while no bucket has to hold a common core as a whole.
    """
    alone = np.repeat(parts > 1, count)
    if not alone.any():
        return core, doc, start, count, codes
    path = np.repeat(np.arange(len(core)), count)
    new = alone | np.append(True, path[1:] != path[:-1])
    first = np.flatnonzero(new)
    path, place = path[first], first - np.repeat(np.cumsum(count) - count, count)[first]
    core = np.where(alone[first], mixed(core[path] + codes[first] % parts[path].astype(np.uint64) + np.uint64(1)), core[path])
    return core, doc[path], start[path] + place, np.diff(np.append(first, len(codes))), codes


def packed(core: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, codes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Paths in one row per bucket.

    Of equal paths those in the first document speak for all.  The others are
    known to repeat and are passed on in any bucket, so that a passage with
    many copies does not fill the bucket of its core.
    """
    begin = np.cumsum(count) - count
    rows, first = firsts(mixed(core) + np.add.reduceat(mixed(codes + np.uint64(1)), begin), doc)
    known = np.zeros(len(core), bool)
    known[rows] = doc[rows] > doc[first]
    out = {name: [] for name in PATHS.names}
    bucket = np.where(known, np.arange(len(core)) % buckets, buckets_of(core, buckets))
    for chosen in by_bucket(bucket):
        chosen = np.concatenate([asked := chosen[~known[chosen]], chosen[known[chosen]]])
        n = count[asked]
        out["bucket"].append(int(bucket[chosen[0]]))
        out["asked"].append(len(asked))
        out["paths"].append(b"".join((doc[chosen].tobytes(), start[chosen].astype(np.int32).tobytes(), count[chosen].astype(np.int32).tobytes())))
        out["codes"].append(codes[np.repeat(begin[asked] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
    return pa.RecordBatch.from_pydict(out, PATHS)


def repeated(table: pa.Table, window: int, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last place (exclusive) of what repeats in a bucket's paths.

    A window repeats if an equal one stands in a document with a smaller number
    or, with ``within``, further ahead in the same one.  Windows are equal if
    all 64 bits of their hashes are: even 80 million different ones around one
    core have a chance of 1 in 5,000 that any two of them are taken for equal.
    """
    codes, asked_paths, known_paths = [], [], []
    for asked, data, code in zip(*(table.column(c) for c in PATHS.names[1:]), strict=True):
        asked, data = asked.as_py(), data.as_buffer()
        n = data.size // 16
        part = [np.frombuffer(data, kind, n, at * n).astype(np.int64) for kind, at in ((np.int64, 0), (np.int32, 8), (np.int32, 12))]
        asked_paths.append([x[:asked] for x in part])
        known_paths.append([x[asked:] for x in part])
        codes.append(np.frombuffer(code.as_buffer(), np.uint64))
    (doc, start, count), known = (map(np.concatenate, zip(*x, strict=True)) for x in (asked_paths, known_paths))
    ends, before = np.cumsum(count), np.cumsum([0, *map(len, codes)])
    hit = np.zeros(before[-1], bool)
    parts = np.uint64(len(hit) // TOGETHER + 1)
    for part in range(int(parts)):  # equal windows have equal codes, so parts can be compared one by one; the codes are not copied as a whole
        inside = [np.flatnonzero(code % parts == part) for code in codes]
        chosen = np.concatenate([first + at for first, at in zip(before, inside)])
        path = np.searchsorted(ends, chosen, "right")
        place = start[path] + chosen - (ends - count)[path]
        rows, first = firsts(np.concatenate([code[at] for code, at in zip(codes, inside)]), doc[path], place)
        hit[chosen[rows]] = (doc[path[rows]] > doc[path[first]]) | (within & (rows != first))
    starts = np.zeros(len(hit) + 1, bool)
    starts[ends - count] = True
    begin = np.flatnonzero(hit & (starts[:-1] | ~np.append(False, hit[:-1])))
    end = np.flatnonzero(hit & (starts[1:] | ~np.append(hit[1:], False)))
    path = np.searchsorted(ends, begin, "right")
    begin, end = (start[path] + at - (ends - count)[path] for at in (begin, end))
    known_doc, known_start, known_count = known
    return (np.concatenate([doc[path], known_doc]), np.concatenate([begin, known_start]),
            np.concatenate([end, known_start + known_count - 1]) + window)
