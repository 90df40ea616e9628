"""Grading texts by ordinal regression on hashed words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import BYTE, FOLD, PUNCTUATION, STEP, Words, mixed, pieces, words

#: Features are hashed into this many weights.
WEIGHTS = 1 << 18
#: Rated documents used for fitting, at most: a random choice that fits one task.
SAMPLE = 10_000
#: Bytes that make up the beginning of a word.
HEADS = (4, 6)


class Model(NamedTuple):
    """Cumulative link model: P(grade <= k) = 1 / (1 + exp(score - cuts[k]))."""

    weights: np.ndarray
    cuts: np.ndarray


def _heads(data: np.ndarray, found: Words, n: int) -> np.ndarray:
    """A hash of the first ``n`` bytes of each word, or of a shorter word."""
    out = np.full(len(found.start), n, np.uint64)
    for k in range(n):
        at = found.start + k
        out = np.where(at < found.end, out * STEP + BYTE[FOLD[data[np.minimum(at, len(data) - 1)]]], out)
    return mixed(out)


def features(texts: pa.Array):
    """The hashed features of each text.

    A word, how it begins (so that inflected forms share a feature), the
    characters between two words, and a word said twice in a row each give one
    feature for every doubling of their count in the text.
    """
    for piece in pieces(texts):
        found = words(piece, PUNCTUATION, fold=True)
        gaps = words(piece, ~PUNCTUATION, fold=False)
        heads = [_heads(piece.data, found, n) for n in HEADS]
        twice = found.hash[1:] == found.hash[:-1]
        for k in range(len(found.rows) - 1):
            a, b = found.rows[k : k + 2]
            kinds, counts = np.unique(np.concatenate([
                found.hash[a:b], *(h[a:b] for h in heads), mixed(gaps.hash[gaps.rows[k] : gaps.rows[k + 1]] + STEP),
                np.full(int(twice[a : max(a, b - 1)].sum()), STEP)]), return_counts=True)
            doublings = np.log2(counts).astype(np.uint64)
            yield np.concatenate([mixed(kinds[doublings >= n] + np.uint64(n)) for n in range(int(doublings.max(initial=0)) + 1)]) % np.uint64(WEIGHTS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fitted(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 100, decay: float = 1e-4) -> Model:
    """Penalised maximum likelihood by accelerated gradient descent.

    Features are scaled by how far the mean grade of texts that have them is
    from the mean of all, in standard errors.  Words that a few texts have by
    chance then hardly count, and far fewer ratings are needed.
    """
    n, known = len(rows), np.arange(len(rows))
    at, row = np.concatenate(rows).astype(np.int64), np.repeat(known, [len(r) for r in rows])
    spread = (grades - grades.mean()) / max(grades.std(), 1e-9)
    scale = np.abs(np.bincount(at, spread[row], WEIGHTS)) / np.sqrt(np.maximum(np.bincount(at, minlength=WEIGHTS), 1))
    scale /= max(np.sqrt((scale[at] ** 2).sum() / n), 1e-9)
    scores = lambda w: np.bincount(row, (w * scale)[at], n)
    back = lambda u: np.bincount(at, u[row], WEIGHTS) * scale

    steepest, size = np.random.default_rng(0).standard_normal(WEIGHTS), 1.0
    for _ in range(8):  # the largest curvature sets the step
        steepest = back(scores(steepest))
        size = max(float(np.linalg.norm(steepest)), 1e-9)
        steepest /= size
    step = 1 / (size / n / 2 + decay)

    shares = np.cumsum(np.bincount(grades, minlength=n_grades)[:-1] + 1) / (n + n_grades)
    weights, cuts, pace = np.zeros(WEIGHTS), np.log(shares / (1 - shares)), 1.0
    ahead, cuts_ahead = weights, cuts
    for _ in range(steps):
        below = np.column_stack([np.zeros(n), _sigmoid(cuts_ahead - scores(ahead)[:, None]), np.ones(n)])
        slope, p = below * (1 - below), np.maximum(below[known, grades + 1] - below[known, grades], 1e-12)
        upper, lower = slope[known, grades + 1] / p, slope[known, grades] / p
        new = ahead - step * (back(upper - lower) / n + decay * ahead)
        rise = np.array([np.where(grades == k, upper, 0).mean() - np.where(grades == k + 1, lower, 0).mean() for k in range(n_grades - 1)])
        new_cuts, new_pace = np.sort(cuts_ahead + rise), (1 + np.sqrt(1 + 4 * pace**2)) / 2
        onward = (pace - 1) / new_pace
        ahead, cuts_ahead = new + onward * (new - weights), np.sort(new_cuts + onward * (new_cuts - cuts))
        weights, cuts, pace = new, new_cuts, new_pace
    return Model((weights * scale).astype(np.float32), cuts)


def fit(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE) -> Model:
    """Fit on documents rated 0 (worst) to ``n_grades`` - 1 in ``ratings`` (doc_id, grade).

    At most ``sample`` ratings are used, chosen by a hash of doc_id.  Ratings
    without a grade or without a document are left out; with none at all every
    grade is as likely as any other.
    """
    chosen = ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def learn(batches):
        groups = list(batches)
        if sum(map(len, groups)):
            group = pd.concat(groups)
            model = fitted(list(features(pa.array(group["text"]))), group["grade"].to_numpy(), n_grades)
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "cuts": [model.cuts.tobytes()]})

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")  # at most ``sample`` narrow rows
    found = rated.repartition(1).mapInPandas(learn, "weights binary, cuts binary").first()
    if found is None:
        return Model(np.zeros(WEIGHTS, np.float32), np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    return Model(np.frombuffer(found.weights, np.float32), np.frombuffer(found.cuts))


def graded(docs: DataFrame, model: Model, top: int) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``p_top`` (chance of grade ``top`` or better) of every row of ``docs``.

    A null text counts as empty and has no features.  Repeated rows get equal
    results; other columns are not read; an empty table gives an empty result.
    """
    def run(batches):
        for batch in batches:
            score = np.array([model.weights[f.astype(np.int64)].sum(dtype=float) for f in features(batch.column("text"))])
            above = 1 - _sigmoid(model.cuts - score[:, None]) if len(score) else np.zeros((0, len(model.cuts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, top - 1])], ["doc_id", "expected_grade", "p_top"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, f"doc_id {texts.schema[0].dataType.simpleString()}, expected_grade double, p_top double")


def grades(labels: DataFrame) -> DataFrame:
    """``labels`` (doc_id, quality, toxic) as grades: 0 toxic, 1 poor, 2 good; null where neither is known."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely good than toxic or poor, with their own columns.

    Rows that share a doc_id go if one of them does.
    """
    poor = graded(docs, fit(docs, grades(labels), 3), top=2).where("p_top < 0.5").select(F.struct("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("id")).join(poor, "id", "left_anti").select("row.*")
