"""The built-in hashed text encoder and vector helpers.

A text becomes a vector by signed feature hashing (Weinberger et al., 2009):
each lower-cased letter/digit token is hashed with MD5; the first 8 hex
digits modulo the dimension give its bucket and the ninth hex digit its sign
(+1 for 0-7, else -1).  Bucket weights are the sums of signs, and the vector
is L2-normalised.

Tokenising and hashing run as native Spark expressions.  Each token becomes
one integer *code* ``bucket * 2 + (1 if sign < 0 else 0)``.  Turning codes
into a dense vector is a scatter-add, which Spark's array functions can only
do in time proportional to tokens x dimensions; it is therefore done by a
vectorised UDF (one ``numpy.bincount`` per few thousand texts) that hands the
numbers back as they lie in memory, without an object for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import settings
from quarry.functions.text import tokens

# Texts whose codes are spread out at a time.
_TOGETHER = 2_000
# Documents whose vectors are handed back at a time.
_ROWS = 500


def hash_codes(text: Column, dims: int = settings.DIMS) -> Column:
    """``array<int>`` of signed bucket codes, one per token occurrence."""
    def code(h: Column) -> Column:
        bucket = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(dims))
        negative = F.when(F.substring(h, 9, 1) < F.lit("8"), F.lit(0)).otherwise(F.lit(1))
        return (bucket * 2 + negative).cast("int")

    return F.transform(F.transform(tokens(text), F.md5), code)


def codes_to_matrix(codes: pd.Series, dims: int) -> np.ndarray:
    """Dense, L2-normalised rows from a Series of code arrays (zero rows stay zero)."""
    n = len(codes)
    if n == 0:
        return np.zeros((0, dims))
    arrays = [np.asarray(c if c is not None else (), dtype=np.int64) for c in codes]
    lengths = np.fromiter((len(a) for a in arrays), dtype=np.int64, count=n)
    return scattered(np.concatenate(arrays) if lengths.sum() else np.zeros(0, dtype=np.int64), lengths, dims)


def scattered(flat: np.ndarray, lengths: np.ndarray, dims: int) -> np.ndarray:
    """Unit rows from the codes of many texts, one after the other."""
    n = len(lengths)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    signs = 1.0 - 2.0 * (flat & 1)
    m = np.bincount(rows * dims + (flat >> 1), weights=signs, minlength=n * dims).reshape(n, dims)
    return normalise_rows(m)


def _dense(codes: pa.Array, dims: int) -> pa.Array:
    """One list of ``dims`` numbers per code list; null stays null."""
    n = len(codes)
    numbers = np.zeros((n, dims))
    for a in range(0, n, _TOGETHER):
        some = codes.slice(a, _TOGETHER)
        lengths = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers[a : a + _TOGETHER] = scattered(some.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lengths, dims)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(dims))
    return pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel()), mask=codes.is_null())


def _dense_lists(batches: Iterator[pa.Array], dims: int) -> Iterator[pa.Array]:
    """The vectors of each row's texts, a few rows at a time: they take many times the room of their codes."""
    for batch in batches:
        for a in range(0, len(batch), _ROWS):
            c = batch.slice(a, _ROWS)
            lengths = c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
            yield pa.ListArray.from_arrays(offsets, _dense(c.flatten(), dims), mask=c.is_null())


def normalise_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    safe = np.where(norms > 0, norms, 1.0)
    return m / safe[:, None]


def codes_similarity(a: Column, b: Column, dims: int = settings.DIMS) -> Column:
    """Cosine similarity of two texts' hash codes, rounded like search scores."""

    @F.pandas_udf(T.DoubleType())
    def similarity(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(np.round(np.einsum("ij,ij->i", codes_to_matrix(x, dims), codes_to_matrix(y, dims)), settings.SCORE_DECIMALS))

    return similarity(a, b)


def dense_vector(codes: Column, dims: int = settings.DIMS) -> Column:
    """Dense ``array<double>`` of length ``dims`` from hash codes."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def densify(c: pa.Array) -> pa.Array:
        return _dense(c, dims)

    return densify(codes)


def hash_vector(text: Column, dims: int = settings.DIMS) -> Column:
    """Dense built-in embedding of a text column (null stays null)."""
    return F.when(text.isNotNull(), dense_vector(hash_codes(text, dims), dims))


def dense_vector_lists(code_lists: Column, dims: int = settings.DIMS) -> Column:
    """``array<array<double>>`` from ``array<array<int>>``: one dense vector per inner code array.

    Used to embed all passages of a document inside its own row, so the
    enriched document needs no explode-and-regroup shuffle.
    """

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def densify_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _dense_lists(batches, dims)

    return densify_lists(code_lists)
