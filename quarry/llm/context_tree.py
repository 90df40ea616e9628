"""Scoring texts by context-tree weighting over bytes, beside a smoothed word-frequency model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import GATHERED, gathered, unpacked
from quarry.llm.repeats import buckets_of
from quarry.llm.tokens import STEP, WHITE, Piece, pieces, words
from quarry.session import checkpointed

#: Bytes of context.  The tree's upper two levels fit every task; lower ones are worked out per pair of last bytes.
DEPTH = 5
#: Stands before a text and ends it; no UTF-8 text holds it.
EDGE = 0xFF
#: Bytes of text whose distinct words and byte sequences are looked up together.
BLOCK = 32 << 20
#: Groups over which the pairs of last bytes are spread.
GROUPS = 256
#: Keys of a block that wait before they are merged with the others.
TOGETHER = 2_000_000
#: The token that ends every text.
END = np.uint64(0xE4D)


def byte_keys(piece: Piece) -> np.ndarray:
    """Each byte of each text and its end, with the bytes before it: latest first, the byte itself last."""
    n = len(piece.offsets) - 1
    padded = np.full(len(piece.data) + n * (DEPTH + 1), EDGE, np.uint8)
    padded[np.arange(len(piece.data)) + np.repeat(np.arange(n) * (DEPTH + 1) + DEPTH, np.diff(piece.offsets))] = piece.data
    keys = padded[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        keys |= padded[DEPTH - back : len(padded) - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    inside = np.ones(len(keys), bool)
    inside[((piece.offsets[1:-1] + 1 + np.arange(n - 1) * (DEPTH + 1))[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[inside]


def word_keys(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and of each text's end, and where each text begins among them."""
    found = words(piece, WHITE, fold=True)
    return np.insert(found.hash, found.rows[1:], END), found.rows[:-1] + np.arange(len(found.rows) - 1)


class Counts:
    """Distinct keys and their counts, put together piece by piece."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

    def add(self, keys: np.ndarray, weight: int) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts * weight)
        self.waiting += len(keys)
        if self.waiting > TOGETHER:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.waiting = [keys[first]], 0
        self.counts = [np.add.reduceat(counts, first) if len(first) else counts]
        return self.keys[0], self.counts[0]


class Lookup:
    """Values by sorted distinct keys.  Most keys are found at once, by a hash; others by halving."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values, self.shift = keys, values, np.uint64(62 - len(keys).bit_length())
        self.table = np.zeros(4 << len(keys).bit_length(), np.int32)
        self.table[keys * STEP >> self.shift] = np.arange(len(keys))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[keys * STEP >> self.shift]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _gathered(buckets: int):
    """Each block's distinct words and byte sequences with their counts in texts to learn from."""
    def run(table: pa.Table) -> pa.Table:
        of_words, of_bytes = Counts(), Counts()
        for batch in unpacked(table):
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                use = learn[piece.first : piece.first + len(piece.offsets) - 1]
                said, starts = word_keys(piece)
                for counts, keys, used in ((of_words, said, np.repeat(use, np.diff(np.append(starts, len(said))))),
                                           (of_bytes, byte_keys(piece), np.repeat(use, np.diff(piece.offsets) + 1))):
                    counts.add(keys[used], 1)
                    counts.add(keys[~used], 0)
        out = {"block": [], "bucket": [], "keys": [], "counts": []}
        for kind, gathered_counts in enumerate((of_words, of_bytes)):
            keys, counts = gathered_counts.merge()
            bucket = (keys >> np.uint64(32)).astype(np.int64) if kind else -1 - buckets_of(keys, buckets)
            cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            for a, b in zip(cut, np.append(cut[1:], len(keys)), strict=True):
                out["block"].append(table.column("block")[0].as_py())
                out["bucket"].append(int(bucket[a]))
                out["keys"].append(keys[a:b].astype(np.uint32 if kind else np.uint64).tobytes())
                out["counts"].append(counts[a:b].astype(np.uint32).tobytes())  # of one block
        return pa.table(out)
    return run


def _together(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All distinct keys of some buckets, their counts, and for each row's keys where they are among them."""
    keys = [np.frombuffer(x, kind) for x in table.column("keys").to_pylist()]
    if kind is np.uint32:  # the bucket is the rest of the key
        keys = [k | np.uint64(bucket << 32) for k, bucket in zip(keys, table.column("bucket").to_pylist(), strict=True)]
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)), at, np.cumsum([len(k) for k in keys])


def _counted(table: pa.Table) -> pa.Table:
    _, counts, _, _ = _together(table, np.uint64)
    return pa.table({"tokens": [int(counts.sum())], "types": [int((counts > 0).sum())]})


def _word_values(table: pa.Table) -> pa.Table:
    _, counts, at, ends = _together(table, np.uint64)
    values = np.split(np.log10(counts + 0.1)[at], ends[:-1])
    return pa.table({**{c: table.column(c) for c in ("block", "bucket", "keys")}, "scores": pa.array([v.tobytes() for v in values], pa.binary())})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by 6."""
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _own_share(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against those of longer contexts, after all that was learned."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def _mixed_bits(keys: np.ndarray, counts: np.ndarray):
    """For each bit of the last byte: its node, the mix of all contexts of 2 to DEPTH bytes, and the upper node's evidence."""
    for bit in range(8):
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1)
        prefix = (keys & np.uint64(0xFF)) >> np.uint64(8 - bit)
        below = share = None
        for depth in range(DEPTH, 1, -1):
            context = keys >> np.uint64(8 * (DEPTH + 1 - depth))
            nodes, first, at = np.unique(context << np.uint64(8) | prefix, return_index=True, return_inverse=True)
            ones, zeros = np.bincount(at, counts * one, len(nodes)), np.bincount(at, counts * (1 - one), len(nodes))
            own = evidence(zeros, ones)
            estimate = (np.where(one, ones[at], zeros[at]) + 0.5) / (ones + zeros + 1)[at]
            if depth == DEPTH:
                whole, mix = own, estimate
            else:
                longer = np.bincount(at[below], whole, len(nodes))
                share = _own_share(own, longer)[at]
                mix = np.where(seen, share * estimate + (1 - share) * mix, estimate)
                whole = np.logaddexp(own, longer) - np.log(2)
            below, seen = first, (ones + zeros > 0)[at]
        yield (1 << bit) | prefix.astype(np.int64), one, mix, seen, nodes + np.uint64(1 << bit), whole


def _upper(table: pa.Table) -> pa.Table:
    """For each two last bytes, how often each byte follows, and the evidence of each node there."""
    keys, counts, _, _ = _together(table, np.uint32)
    contexts, at = np.unique(keys >> np.uint64(32), return_inverse=True)
    known = np.zeros((len(contexts), 256))
    for *_, nodes, whole in _mixed_bits(keys, counts):
        known[np.searchsorted(contexts, nodes >> np.uint64(8)), (nodes & np.uint64(0xFF)).astype(np.int64)] = whole
    follow = np.bincount(at * 256 + (keys & np.uint64(0xFF)).astype(np.int64), counts, len(contexts) * 256).reshape(-1, 256)
    return pa.table({"bucket": contexts.astype(np.int64), "counts": [x.tobytes() for x in follow], "evidence": [x.tobytes() for x in known]})


class Top:
    """Contexts of no byte and of one byte: per node, the chance of a one, its weight, and whether it was seen."""

    def __init__(self, rows: list) -> None:
        counts, longer = np.zeros((257, 256)), np.zeros((257, 256))
        for row in rows:  # the last row is for no context
            counts[row.bucket >> 8] += np.frombuffer(row.counts)
            longer[row.bucket >> 8] += np.frombuffer(row.evidence)
        counts[256] = counts.sum(axis=0)
        nodes = np.zeros((257, 512))
        nodes[:, 256:] = counts
        for k in range(255, 0, -1):
            nodes[:, k] = nodes[:, 2 * k] + nodes[:, 2 * k + 1]
        zeros, ones = nodes[:, 0::2], nodes[:, 1::2]  # of node k, at k
        own = evidence(zeros, ones)
        longer[256] = (np.logaddexp(own[:256], longer[:256]) - np.log(2)).sum(axis=0)
        self.one, self.share, self.seen = (ones + 0.5) / (zeros + ones + 1), _own_share(own, longer), zeros + ones > 0


def _byte_values(top: Top):
    def run(table: pa.Table) -> pa.Table:
        keys, counts, at, ends = _together(table, np.uint32)
        last, score = (keys >> np.uint64(40)).astype(np.int64), np.zeros(len(keys))
        for node, one, mix, seen, _, _ in _mixed_bits(keys, counts):
            for context in (last, 256):
                estimate = np.where(one, top.one[context, node], 1 - top.one[context, node])
                share = top.share[context, node]
                mix = np.where(seen, share * estimate + (1 - share) * mix, estimate)
                seen = top.seen[context, node]
            score += np.log10(mix)
        values = np.split(score[at].astype(np.float32), ends[:-1])
        return pa.table({**{c: table.column(c) for c in ("block", "bucket", "keys")},
                         "scores": pa.array([v.tobytes() for v in values], pa.binary())})
    return run


def _scored(docs: pa.Table, values: pa.Table) -> pa.Table:
    lookups = []
    for of_words, kind, score in ((True, np.uint64, np.float64), (False, np.uint32, np.float32)):
        rows = [(np.frombuffer(keys, kind).astype(np.uint64) | np.uint64(0 if of_words else bucket << 32), np.frombuffer(scores, score)) for bucket, keys, scores in
                zip(*(values.column(c).to_pylist() for c in ("bucket", "keys", "scores")), strict=True) if (bucket < 0) == of_words]
        keys = np.concatenate([k for k, _ in rows])
        order = np.argsort(keys)
        lookups.append(Lookup(keys[order], np.concatenate([v for _, v in rows])[order]))
    out = []
    for batch in unpacked(docs):
        columns = [[], [], [], []]
        for piece in pieces(batch.column("text")):
            said, starts = word_keys(piece)
            value = lookups[0](said)
            by_byte = lookups[1](byte_keys(piece)).astype(np.float64)
            for column, part in zip(columns, (
                    np.diff(np.append(starts, len(said))), np.add.reduceat((value > -0.5).astype(np.int64), starts),
                    np.add.reduceat(value, starts), np.add.reduceat(by_byte, piece.offsets[:-1] + np.arange(len(starts)))), strict=True):
                column.append(part)
        out.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("learn"), *(pa.array(np.concatenate(c)) for c in columns)],
                                              ["doc_id", "learned", "n_tokens", "n_known", "words", "score"]))
    return pa.Table.from_batches(out)


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """How probable each text is, as log10, to models of the texts for which ``learn`` is true.

    Returns one row per input row: ``doc_id``, ``learned``, ``n_tokens``
    (words, A-Z in lower case, and the end), ``n_known`` (tokens seen in texts
    learned from), ``train_tokens`` (all of those), ``word_score`` (frequency of
    each token, smoothed by 0.1) and ``score``, by context-tree weighting: each
    bit of each byte is predicted by all contexts of 0 to 5 bytes before it,
    with Krichevsky-Trofimov estimates weighed by how well they told the texts
    learned from.  ``-score / bytes / log10(2)`` is the code length per byte.

    Texts are scored in blocks.  A block sends only its distinct words and byte
    sequences to where they are counted over all blocks, and gets back a value
    for each: neither the vocabulary nor the tree is ever in one place, and a
    frequent word travels once per block.

    A null text counts as empty, whose only token is its end.  ``learn`` counts
    as false where null.  Repeated rows count each; other columns are not read
    unless ``learn`` does; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    by_block = texts.mapInArrow(gathered(lambda batch: batch.column("block").to_numpy()), GATHERED).groupBy("block")
    distinct = checkpointed(by_block.applyInArrow(_gathered(blocks * 8), "block long, bucket long, keys binary, counts binary"))
    reply = "block long, bucket long, keys binary, scores binary"
    of_words = distinct.where("bucket < 0").groupBy("bucket")
    # Two last bytes stay together; rare ones share a group.
    of_bytes = distinct.where("bucket >= 0").groupBy(F.pmod(F.hash("bucket"), F.lit(GROUPS)).alias("group"))
    top = Top(of_bytes.applyInArrow(_upper, "bucket long, counts binary, evidence binary").collect())  # 65,536 rows of 4 KB at most
    tokens, types = of_words.applyInArrow(_counted, "tokens long, types long").agg(F.sum("tokens"), F.sum("types")).first()
    values = of_words.applyInArrow(_word_values, reply).union(of_bytes.applyInArrow(_byte_values(top), reply))
    scored = by_block.cogroup(values.groupBy("block")).applyInArrow(
        _scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned boolean, n_tokens long, n_known long, words double, score double")
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"),
                         (F.col("words") - F.col("n_tokens") * F.log10(F.lit((tokens or 0) + 0.1 * ((types or 0) + 1)))).alias("word_score"), "score")
