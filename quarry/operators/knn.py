"""Nearest-neighbour search of a table of queries against a table of vectors.

Every row of the corpus meets every query in some task, and Spark splits the
work over both sides; no vector passes through the driver.  A document scores
as its best row.  A task reads its queries first and then the documents, a few
thousand rows at a time, and keeps the best per query; one small shuffle merges
tasks.  Where all scores are wanted, both tables travel packed in blocks.

Vectors are first compared roughly, in small numbers that are quick to add; a
query that has few nonzero numbers reads only these, and goes on from the sum
that it shares with the query before.  The exact search scores
in full every document that may still be among the best after rounding.  The
approximate search trusts the rough comparison: the ``num_candidates``
documents that seem nearest to a query in the whole corpus are its shortlist.
Each is scored over all its rows, so every score it returns is the exact one.
Both pass over documents that are further away than those a task already
holds, so the later a block comes, the fewer they score.

Scores are cosine similarities (0 when either vector is zero), rounded to
``settings.SCORE_DECIMALS`` before ranking; ties go to the smaller document
key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import settings
from quarry.functions.vectors import codes_to_matrix, normalise_rows, scattered
from quarry.session import checkpointed

# Rows compared at a time: where all scores of two blocks are held at once, and for vectors and their queries.
_BLOCK_ROWS, _VECTOR_ROWS, _QUERY_ROWS = 2_000, 16_000, 16_000
# Rough comparison: steps between 0 and 1, numbers of a query that are added one by one, and queries multiplied at a time.
_STEPS, _FEW, _TOGETHER = 4_096, 40, 250
# Rows of one block that may seem near to a query before they are looked at more closely.
_MANY = 200
# Numbers in the vectors from which a task learns what is near, before it has found any documents.
_FIRST = 200_000


class VectorColumn:
    """How a DataFrame holds its vectors: dense ``array<double|float>`` or hash codes."""

    def __init__(self, name: str, dims: int, codes: bool = False):
        self.name, self.dims, self.codes = name, dims, codes

    def matrix(self, values: pd.Series) -> np.ndarray:
        if self.codes:
            return codes_to_matrix(values, self.dims)
        if len(values) == 0:
            return np.zeros((0, self.dims))
        return normalise_rows(np.stack([np.asarray(v, dtype=np.float64) for v in values]))

    def numbers(self) -> Column:
        """The column in its smallest form, for the way to other tasks."""
        return F.col(self.name).cast(("array<smallint>" if self.dims < 16_000 else "array<int>") if self.codes else "array<double>")

    def unpacked(self, values: pa.ChunkedArray) -> np.ndarray:
        """:meth:`matrix` of what :meth:`numbers` sent."""
        lists = values.combine_chunks()
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        if self.codes:
            return scattered(flat.astype(np.int64), lists.value_lengths().to_numpy().astype(np.int64), self.dims)
        return normalise_rows(flat.reshape(len(lists), self.dims))


def _round(s: np.ndarray) -> np.ndarray:
    return np.round(s, settings.SCORE_DECIMALS)


def top_mask(d: np.ndarray, k: int) -> np.ndarray:
    """Per column, the k best rows by value desc then row index asc (rows sorted by key)."""
    valid = d > -np.inf
    u = d.shape[0]
    if u <= k:
        return valid
    thr = np.partition(d, u - k, axis=0)[u - k]
    gt = d > thr
    need = k - gt.sum(axis=0)
    eq = d == thr
    return (gt | (eq & (np.cumsum(eq, axis=0) <= need))) & valid


def _packed(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at least ``rows`` rows as one row each; neighbouring rows of one key stay together."""
    def block(table: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if len(rest) <= rows:
            continue
        keys = rest.column(0).to_pandas().to_numpy()
        cuts, last = np.flatnonzero(keys[1:] != keys[:-1]) + 1, 0
        for at in cuts:
            if at - last >= rows:
                yield block(rest.slice(last, at - last))
                last = at
        rest = rest.slice(last)
    if rest is not None and len(rest):
        yield block(rest)


def _blocks(rows: DataFrame, columns: list[str], vector: str, name: str, size: int) -> DataFrame:
    """``rows`` packed and kept in the shared folder, so that they are worked out once whatever they meet."""
    packed = rows.select(*columns, vector).where(F.col(vector).isNotNull()).mapInArrow(lambda it: _packed(it, size), "block binary")
    return checkpointed(packed).withColumnRenamed("block", name)


def _unpacked(block: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(block).read_pandas()


def _by_document(docs: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by document and chunk, the distinct documents, and where each begins."""
    distinct, at = np.unique(docs, return_inverse=True)
    order = np.lexsort((chunks, at))
    return order, distinct, np.flatnonzero(np.append(True, np.diff(at[order]) > 0))


def best_found(found: pd.DataFrame, k: int, by: str = "score") -> pd.DataFrame:
    """The k best documents per query among a task's candidates."""
    best = found.sort_values(["q", by, "doc"], ascending=[True, False, True], kind="mergesort").drop_duplicates(["q", "doc"])
    return best.groupby("q", sort=False).head(k)


class _Best:
    """The k best documents that a task has found so far for each query of a block."""

    def __init__(self, asked: np.ndarray, k: int, by: str):
        self.asked, self.k, self.by = pd.Index(asked), k, by
        self.found, self.new, self.floor = None, [], np.full(len(asked), -np.inf)

    def add(self, found: pd.DataFrame) -> None:
        if len(found):
            self.new.append(found)
            if self.found is None or sum(map(len, self.new)) > len(self.found) // 2:
                self.merge()

    def merge(self) -> pd.DataFrame | None:
        """Fold in what was added; ``floor`` becomes the score that a further document must reach."""
        if self.new:
            self.found, self.new = best_found(pd.concat([self.found, *self.new] if self.found is not None else self.new), self.k, self.by), []
            last = self.found[self.found.groupby("q", sort=False).cumcount() == self.k - 1]
            at = self.asked.get_indexer_for(last["q"]) if self.asked.is_unique else np.zeros(0, np.int64)
            self.floor[at] = last[self.by].to_numpy()[: len(at)]
        return self.found


def _meeting(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Every two blocks, split over both sides: few tasks hold results for the same query."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    sides = max(1, min(queries.count(), cores))
    pieces = -(-3 * cores // sides)
    corpus = corpus.coalesce(pieces) if corpus.rdd.getNumPartitions() >= pieces else corpus.repartition(pieces)
    return corpus.crossJoin(queries.repartition(sides).hint("shuffle_replicate_nl"))


def compare_blocks(corpus: DataFrame, queries: DataFrame, doc_key: str, chunk_key: str | None, query_key: str,
                   corpus_vec: VectorColumn, query_vec: VectorColumn, find, extra: list[T.StructField], k: int | None = None,
                   by: str = "score", sizes: tuple[int, int] = (_BLOCK_ROWS, _BLOCK_ROWS)) -> DataFrame:
    """``find(docs, starts, chunks, corpus matrix, queries, query matrix, floor)`` for every two blocks: q, doc, score and ``extra``.

    With ``k`` a task returns only the k best documents per query; ``floor`` is what a document must reach to be one of them.
    """
    chunk = [chunk_key] if chunk_key else []
    pairs = _meeting(_blocks(corpus, [doc_key, *chunk], corpus_vec.name, "corpus", sizes[0]),
                     _blocks(queries, [query_key], query_vec.name, "queries", sizes[1]))
    schema = T.StructType([T.StructField("q", queries.schema[query_key].dataType), T.StructField("doc", corpus.schema[doc_key].dataType),
                           T.StructField("score", T.DoubleType()), *extra])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = None, {}
        for batch in batches:
            for left, right in zip(batch["corpus"], batch["queries"], strict=True):
                if left != last:
                    rows, last = _unpacked(left), left
                    order, docs, starts = _by_document(rows[doc_key].to_numpy(), rows[chunk_key].to_numpy() if chunk_key else np.arange(len(rows)))
                    rows = rows.iloc[order]
                    matrix = corpus_vec.matrix(rows[corpus_vec.name])
                    chunks = rows[chunk_key].to_numpy() if chunk_key else np.zeros(len(rows), np.int64)
                asked = _unpacked(right)
                keys = asked[query_key].to_numpy()
                best = None if k is None else held.setdefault(right, _Best(keys, k, by))
                found = find(docs, starts, chunks, matrix, keys, query_vec.matrix(asked[query_vec.name]), None if best is None else best.floor)
                if best is not None:
                    best.add(found)
                elif len(found):
                    yield found
        yield from (found for best in held.values() if (found := best.merge()) is not None)

    return pairs.mapInPandas(run, schema)


class _Asked:
    """A block of queries by their nonzero numbers, and the order in which they share sums of columns.

    Most queries of few words are small multiples of one number, so their rough
    scores are sums of columns.  Queries are ordered by their columns, the most
    used first, and each goes on from the sum that it shares with the one before.
    """

    def __init__(self, matrix: np.ndarray):
        self.shape = matrix.shape
        at, self.used = np.nonzero(matrix)
        self.values, self.begin = matrix[at, self.used], np.searchsorted(at, np.arange(len(matrix) + 1))
        size = np.abs(self.values)
        smallest = np.full(len(matrix), np.inf)
        np.minimum.at(smallest, at, size)
        times = size / smallest[at]
        whole = np.rint(times)
        adds, length = np.bincount(at, whole, len(matrix)), np.sqrt(np.bincount(at, whole * whole, len(matrix)))
        few = (adds <= _FEW) & (length * _STEPS + _FEW < 32_767) & (np.bincount(at, np.abs(times - whole), len(matrix)) < 1e-6)
        self.scale, self.off = _STEPS * length, adds / 2 + 1
        self.margin = np.where(few, 2 * self.off / np.maximum(self.scale, 1), 2e-5) + 10.0**-settings.SCORE_DECIMALS
        self.unit = np.where(few & (adds > 0), self.scale, 1)
        self.many, self.empty = np.flatnonzero(~few), np.flatnonzero(adds == 0)

        column = self.used * 2 + (self.values < 0)
        place = np.argsort(np.argsort(-np.bincount(column[few[at]], minlength=2 * matrix.shape[1]), kind="stable"))
        order = np.lexsort((place[column], at))
        column, whole = column[order].tolist(), whole[order].astype(int).tolist()
        rank, begin = place.tolist(), self.begin.tolist()
        paths = sorted(([rank[c] for c, n in zip(column[begin[q] : begin[q + 1]], whole[begin[q] : begin[q + 1]], strict=True) for _ in range(n)], q)
                       for q in np.flatnonzero(few & (adds > 0)).tolist())
        back = np.argsort(place).tolist()
        self.sums, last = [], []
        for path, query in paths:
            same = next((i for i, (x, y) in enumerate(zip(path, last)) if x != y), min(len(path), len(last)))
            self.sums.append((query, same, [(back[c] >> 1, back[c] & 1) for c in path[same:]]))
            last = path

    def row(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and values of a query's nonzero numbers."""
        mine = slice(self.begin[query], self.begin[query + 1])
        return self.used[mine], self.values[mine]

    def single(self, some: np.ndarray) -> np.ndarray:
        """Some queries in full, in single precision."""
        out = np.zeros((len(some), self.shape[1]), np.float32)
        for to, query in zip(out, some, strict=True):
            used, values = self.row(query)
            to[used] = values
        return out


class _Rough:
    """A block's vectors in small whole numbers, column by column, to find the documents near a query quickly."""

    def __init__(self, matrix: np.ndarray, starts: np.ndarray):
        self.matrix, self.starts = matrix, starts
        self.document = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(matrix))))
        self.columns, self.transposed = None, None

    def _closest(self, rows: np.ndarray, worth: np.ndarray, k: int) -> np.ndarray:
        """Of ``rows``, those of the k best documents; equally good ones in order."""
        docs, first = np.unique(self.document[rows], return_index=True)
        best = top_mask(np.maximum.reduceat(worth, first)[:, None], k)[:, 0]
        return np.repeat(best, np.diff(np.append(first, len(rows))))

    def _reached(self, wanted: _Asked, floor: np.ndarray, k: int, margin: float) -> np.ndarray:
        """``floor``, or where there is none yet, what the k-th nearest of the first documents reaches."""
        docs = min(len(self.starts), max(_FIRST // self.matrix.shape[1], 2 * k))
        new = np.flatnonzero(floor == -np.inf)
        if docs < k or not len(new):
            return floor
        floor, rows = floor.copy(), np.append(self.starts, len(self.matrix))[docs]
        first = np.ascontiguousarray(self.matrix[:rows].T.astype(np.float32))
        groups = self.starts[: docs : max(1, min(8, docs // (4 * k)))]  # the best of k groups are k documents
        for a in range(0, len(new), _TOGETHER):
            some = new[a : a + _TOGETHER]
            best = np.maximum.reduceat(wanted.single(some) @ first, groups, axis=1)
            floor[some] = np.partition(best, len(groups) - k, axis=1)[:, len(groups) - k] - margin
        return floor

    def near(self, wanted: _Asked, floor: np.ndarray, k: int, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, query and rough score wherever a document may reach the query's ``floor`` and the k best of the block."""
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        floor = self._reached(wanted, floor, k, 1e-5 if exact else 2e-3)

        def keep(query: int, rows: np.ndarray, rough: np.ndarray) -> None:
            if len(rows) > max(_MANY, 2 * k):
                used, values = wanted.row(query)
                worth = _round(np.einsum("ij,j->i", self.matrix[np.ix_(rows, used)], values)) if exact else rough
                closest = self._closest(rows, worth, k)
                rows, rough = rows[closest], rough[closest]
            found.append((rows, rough, [query], [len(rows)]))

        for query in wanted.empty:  # as far from every document
            rows = self.starts[:k]
            found.append((rows, np.zeros(len(rows)), [query], [len(rows)]))
        if wanted.sums:
            if self.columns is None:
                self.columns = list(np.ascontiguousarray(np.rint(self.matrix.T * _STEPS).astype(np.int16)))
            held = floor > -np.inf
            least = np.ceil(np.where(held, floor, 0) * wanted.scale - (wanted.off if exact else 0) - 1e-6)
            least = np.where(held, np.maximum(least, -32_768), -32_768).astype(np.int16)
            sums, change = list(np.zeros((_FEW + 1, len(self.matrix)), np.int16)), (np.add, np.subtract)
            eights = np.zeros((-(-len(self.matrix) // 8), 8), bool)  # rows are looked up eight at a time
            reached, any_of = eights.reshape(-1)[: len(self.matrix)], eights.view(np.uint64)[:, 0]
            for query, depth, steps in wanted.sums:
                for column, negative in steps:
                    change[negative](sums[depth], self.columns[column], sums[depth + 1])
                    depth += 1
                rough = sums[depth]
                if rough.max() >= least[query]:
                    np.greater_equal(rough, least[query], reached)
                    some = np.flatnonzero(any_of)
                    at, place = np.nonzero(eights[some])
                    rows = some[at] * 8 + place
                    keep(query, rows, rough[rows])

        if len(wanted.many) and self.transposed is None:
            self.transposed = np.ascontiguousarray(self.matrix.T.astype(np.float32))
        least = (floor - (1e-5 if exact else 0)).astype(np.float32)
        for a in range(0, len(wanted.many), _TOGETHER):
            some = wanted.many[a : a + _TOGETHER]
            rough = wanted.single(some) @ self.transposed
            query, rows = np.divmod(np.flatnonzero(rough >= least[some, None]), rough.shape[1])
            cuts = np.searchsorted(query, np.arange(len(some) + 1))
            if np.diff(cuts).max() <= max(_MANY, 2 * k):
                found.append((rows, rough[query, rows].astype(np.float64), some, np.diff(cuts)))
                continue
            for i, q in enumerate(some):
                mine = rows[cuts[i] : cuts[i + 1]]
                keep(q, mine, rough[i, mine].astype(np.float64))
        rows, rough, query, times = map(np.concatenate, zip(*found, strict=True))
        query = np.repeat(query.astype(np.int64), times.astype(np.int64))
        return self.document[rows], query, rough / wanted.unit[query]


def _products(matrix: np.ndarray, row: np.ndarray, wanted: _Asked, query: np.ndarray) -> np.ndarray:
    """Inner products of given rows and queries, over the numbers that are not zero in the query."""
    begin = wanted.begin
    sizes, out = np.diff(begin), np.zeros(len(row))
    for a in range(0, len(row), 10_000):
        n = sizes[query[a : a + 10_000]]
        place = np.repeat(begin[query[a : a + 10_000]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        values = matrix[np.repeat(row[a : a + 10_000], n), wanted.used[place]] * wanted.values[place]
        some = np.flatnonzero(n)
        if len(some):
            out[a + some] = np.add.reduceat(values, (np.cumsum(n) - n)[some])
    return out


def _nearest(k: int, exact: bool, exclude_self: bool):
    """Finds the documents of a block that may be among the k nearest to a query, and scores them over all their rows."""
    last = [None, None]

    def find(docs, starts, chunks, matrix, asked, wanted, floor):
        if last[0] is not matrix:
            last[:] = matrix, _Rough(matrix, starts)
        if not isinstance(wanted, _Asked):
            wanted = _Asked(wanted)
        doc, query, near = last[1].near(wanted, floor, k + exclude_self, exact)
        order = np.lexsort((-near, doc, query))
        doc, query, near = doc[order], query[order], near[order]
        first = np.append(True, (np.diff(doc) != 0) | (np.diff(query) != 0))[: len(doc)]
        if exclude_self:
            first &= docs[doc] != asked[query]
        doc, query, near = doc[first], query[first], near[first]
        if not len(doc):
            return pd.DataFrame()
        order = np.lexsort((-near, query))  # what is further away than the k-th by more than the rounding can't be among the k nearest
        begin = np.flatnonzero(np.append(True, np.diff(query[order]) != 0))
        size = np.diff(np.append(begin, len(query)))
        enough = size >= k
        least = np.full(len(asked), -np.inf)
        least[query[order[begin[enough]]]] = near[order[begin[enough] + k - 1]]
        close = near >= (least - (wanted.margin if exact else 0))[query]
        doc, query, near = doc[close], query[close], near[close]
        sizes = np.diff(np.append(starts, len(matrix)))[doc]
        row = np.repeat(starts[doc] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = _round(_products(matrix, row, wanted, np.repeat(query, sizes)))
        found = pd.DataFrame({"q": asked[query], "doc": docs[doc], "score": np.maximum.reduceat(scores, np.cumsum(sizes) - sizes)})
        return found[found["score"].to_numpy() >= floor[query]] if exact else found.assign(near=near)

    return find


def _side_by_side(corpus: DataFrame, queries: DataFrame, doc_key: str, chunk_key: str | None, query_key: str,
                  corpus_vec: VectorColumn, query_vec: VectorColumn, shares: int) -> DataFrame:
    """Every row of the corpus with every query in one partition: first the partition's queries, then its documents in order.

    Rows travel once for each share of the queries, and queries once for each
    share of the corpus; a document's rows stay together.
    """
    pieces = -(-3 * corpus.sparkSession.sparkContext.defaultParallelism // shares)
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = (corpus.select(F.col(doc_key).alias("doc"), (F.col(chunk_key) if chunk_key else F.lit(0)).cast("long").alias("chunk"), corpus_vec.numbers().alias("held"))
            .where(F.col("held").isNotNull()).select("*", (part("doc", pieces) * shares).alias("piece"), every(shares).alias("share")))
    asked = (queries.select(F.col(query_key).alias("q"), query_vec.numbers().alias("asked")).where(F.col("asked").isNotNull())
             .select("*", part("q", shares).alias("share"), every(pieces).alias("piece")).withColumn("piece", F.col("piece") * shares))
    both = held.unionByName(asked, allowMissingColumns=True)
    return (both.repartitionById(pieces * shares, F.col("piece") + F.col("share")).sortWithinPartitions(F.col("held").isNotNull(), "doc", "chunk")
            .select("q", "asked", "doc", "held"))


def _part_of_list(listed: int, pieces: int) -> int:
    """How many of a query's ``listed`` nearest documents one of ``pieces`` random parts of the corpus holds at most, but for rare cases."""
    mean = listed / pieces
    return int(mean + 4 * mean**0.5) + 1


def _candidates(corpus: DataFrame, queries: DataFrame, doc_key: str, chunk_key: str | None, query_key: str, corpus_vec: VectorColumn,
                query_vec: VectorColumn, k: int, exclude_self: bool, listed: int | None = None) -> DataFrame:
    """The k best documents per query that each task finds: q, doc, score, near, nears.

    With ``listed`` they are the best of the task's part of a shortlist of so
    many.  ``near`` is what they seemed to score, and ``nears`` what all on the
    list did; a query's first row holds it.
    """
    exact = listed is None
    # With as many queries as documents, or long lists for each, fewer tasks look for the same query.
    shares = 6 if exclude_self or max(k, listed or 0) > 10 else 2
    rows = _side_by_side(corpus, queries, doc_key, chunk_key, query_key, corpus_vec, query_vec, shares)
    by = "score" if exact else "near"
    if listed:
        listed = min(listed, max(k, _part_of_list(listed, -(-3 * corpus.sparkSession.sparkContext.defaultParallelism // shares))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, waiting, asking, blocks, types = _nearest(listed or k, exact, exclude_self), [], [], [], None
        names = [], []  # the documents seen so far, which are in order, and how many they are

        def ask() -> None:
            if asking:
                table = pa.concat_tables(asking)
                asking.clear()
                keys = table["q"].to_pandas().to_numpy()
                blocks.append((keys, _Asked(query_vec.unpacked(table["asked"])), _Best(keys, listed or k, by)))

        def compare(table: pa.Table) -> None:
            keys = table["doc"].to_pandas().to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            docs = keys[starts] if exclude_self else np.arange(len(starts)) + sum(names[1])
            names[0].append(table["doc"].combine_chunks().take(pa.array(starts)))
            names[1].append(len(starts))
            matrix = corpus_vec.unpacked(table["held"])
            for asked, wanted, best in blocks:
                best.add(find(docs, starts, None, matrix, asked, wanted, best.floor))

        for batch in batches:
            types = types or [batch.schema.field("q").type, batch.schema.field("doc").type, pa.float64(), pa.float64()]
            table = pa.Table.from_batches([batch])
            queries = table["held"].null_count
            if queries:
                asking.append(table.slice(0, queries).select(["q", "asked"]))
                if sum(map(len, asking)) >= _QUERY_ROWS:
                    ask()
            if queries == len(table):
                continue
            ask()
            waiting.append(table.slice(queries).select(["doc", "held"]))
            if blocks and sum(map(len, waiting)) > _VECTOR_ROWS:
                rest = pa.concat_tables(waiting)
                keys = rest["doc"].to_pandas().to_numpy()
                cut = np.flatnonzero(keys != keys[-1])
                if len(cut):  # the last document may go on
                    compare(rest.slice(0, cut[-1] + 1))
                    rest = rest.slice(cut[-1] + 1)
                waiting = [rest]
        if blocks and waiting:
            compare(pa.concat_tables(waiting))
        for *_, best in blocks:
            if (found := best.merge()) is not None:
                kept = found.reindex(columns=["q", "doc", "score", "near"]) if exact else best_found(found, k)
                columns = [pa.array(kept[c], t if c != "doc" or exclude_self else pa.int64(), from_pandas=True) for c, t in zip(kept, types, strict=True)]
                if not exclude_self:
                    columns[1] = pa.concat_arrays(names[0]).take(columns[1])
                first = ~kept["q"].duplicated().to_numpy() & (not exact)
                sizes = np.zeros(len(kept), np.int64)
                sizes[first] = 0 if exact else found.groupby("q").size().to_numpy()
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                nears = pa.ListArray.from_arrays(offsets, pa.array([] if exact else found["near"], pa.float64()), mask=pa.array(~first))
                yield pa.RecordBatch.from_arrays([*columns, nears], [*kept, "nears"])

    return rows.mapInArrow(run, T.StructType([T.StructField("q", queries.schema[query_key].dataType), T.StructField("doc", corpus.schema[doc_key].dataType),
                                              T.StructField("score", T.DoubleType()), T.StructField("near", T.DoubleType()), T.StructField("nears", T.ArrayType(T.DoubleType()))]))


def ranked(cands: DataFrame, k: int) -> DataFrame:
    """Merge the tasks' candidates and keep the k best per query."""
    best = cands.groupBy("q", "doc").agg(F.max("score").alias("score"))
    w = Window.partitionBy("q").orderBy(F.desc("score"), F.asc("doc"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def exact_top_k(spark: SparkSession, corpus: DataFrame, queries: DataFrame, *, doc_key: str,
                corpus_vec: VectorColumn, query_vec: VectorColumn, chunk_key: str | None = None,
                query_key: str = "query_id", k: int = settings.K, exclude_self: bool = False) -> DataFrame:
    """Exact top-k documents per query: columns ``q, doc, score, rank``."""
    return ranked(_candidates(corpus, queries, doc_key, chunk_key, query_key, corpus_vec, query_vec, k, exclude_self), k)


def shortlist_top_k(spark: SparkSession, corpus: DataFrame, queries: DataFrame, *, doc_key: str,
                    corpus_vec: VectorColumn, query_vec: VectorColumn, chunk_key: str | None = None,
                    query_key: str = "query_id", k: int = settings.K, exclude_self: bool = False,
                    num_candidates: int = settings.NUM_CANDIDATES) -> DataFrame:
    """Approximate top-k documents per query, with exact scores: ``q, doc, score, rank``."""
    found = _candidates(corpus, queries, doc_key, chunk_key, query_key, corpus_vec, query_vec, k, exclude_self, num_candidates)
    lists = found.groupBy("q").agg(F.sort_array(F.flatten(F.collect_list("nears")), asc=False).alias("nears"),
                                   F.collect_list(F.struct("doc", "score", "near")).alias("found"))
    last = F.coalesce(F.try_element_at("nears", F.lit(num_candidates)), F.lit(float("-inf")))  # of the whole corpus's shortlist
    shortlist = lists.withColumn("last", last).select("q", F.explode(F.filter("found", lambda d: d["near"] >= F.col("last"))).alias("d"))
    return ranked(shortlist.select("q", "d.doc", "d.score"), k)


def positive_pairs(spark: SparkSession, corpus: DataFrame, queries: DataFrame, *, doc_key: str,
                   chunk_key: str, corpus_vec: VectorColumn, query_vec: VectorColumn,
                   query_key: str = "query_id") -> DataFrame:
    """Every (query, document) whose best row scores above 0: ``q, doc, score, best_chunk, matched``.

    All rows of a document are brought into one block, so that its pairs are whole where they are found and never move.
    """
    corpus = corpus.repartition(doc_key).sortWithinPartitions(doc_key)

    def find(docs, starts, chunks, matrix, asked, asked_matrix, floor):
        scores = _round(matrix @ asked_matrix.T)
        best = np.maximum.reduceat(scores, starts, axis=0)
        document = np.repeat(np.arange(len(docs)), np.diff(np.append(starts, len(matrix))))
        rows = np.arange(len(scores))[:, None]
        first = np.minimum.reduceat(np.where(scores == best[document], rows, len(scores)), starts, axis=0)
        matched = np.add.reduceat((scores > 0).astype(np.int64), starts, axis=0)
        doc, query = np.nonzero(best > 0)
        return pd.DataFrame({"q": asked[query], "doc": docs[doc], "score": best[doc, query],
                             "best_chunk": chunks[first[doc, query]].astype(np.int64), "matched": matched[doc, query]})

    pairs = compare_blocks(corpus, queries, doc_key, chunk_key, query_key, corpus_vec, query_vec, find,
                           [T.StructField("best_chunk", T.LongType()), T.StructField("matched", T.LongType())])
    return pairs.select("q", "doc", "score", F.col("best_chunk").cast("int").alias("best_chunk"), F.col("matched").cast("int").alias("matched"))


def recall_per_query(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per query with exact hits: ``q, exact, matched, recall`` (matched = |approx ∩ exact|)."""
    hits = exact.select("q", "doc").join(approx.select("q", "doc", F.lit(1).alias("hit")), ["q", "doc"], "left")
    per_q = hits.groupBy("q").agg(F.count(F.lit(1)).cast("int").alias("exact"),
                                  F.sum(F.coalesce("hit", F.lit(0))).cast("int").alias("matched"))
    return per_q.withColumn("recall", F.col("matched") / F.col("exact"))


def recall_against_exact(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean over queries of |approx ∩ exact| / |exact| (one row: queries, recall)."""
    return recall_per_query(approx, exact).agg(F.count(F.lit(1)).alias("queries"), F.avg("recall").alias("recall"))
