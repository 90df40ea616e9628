"""Embedding titles, passages and questions; checking and decoding vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import settings
from quarry.functions.text import is_blank_strict
from quarry.functions.vectors import hash_codes, hash_vector


def hash_embed(rows: DataFrame, keys: list[str], text: str, dims: int = settings.DIMS) -> DataFrame:
    """Sparse built-in vectors: one row per (keys..., bucket) with a nonzero weight.

    ``keys`` tell the rows apart.  Each text is encoded inside its own row, so
    nothing is grouped, sorted or moved, however many texts a task has.
    """
    weights = rows.select(*keys, F.posexplode(hash_vector(F.col(text), dims)).alias("bucket", "weight"))
    return weights.where(F.col("weight") != 0)


def title_embedding(docs: DataFrame, dims: int = settings.DIMS) -> DataFrame:
    """Dense title vector for present titles; null for null or blank ones."""
    title = F.col("title")
    return docs.select("id", F.when(~is_blank_strict(title), hash_vector(title, dims)).alias("title_embedding"))


def passage_embedding(passage_rows: DataFrame, dims: int = settings.DIMS, dedupe: bool = True) -> DataFrame:
    """Attach a dense vector to every passage row.

    With ``dedupe`` every distinct passage text is embedded once: texts are
    keyed by their SHA-256 digest, one representative per digest is encoded,
    and the vectors are joined back on the digest.  This is the plan for
    costly encoders; AQE's skew handling splits a digest shared by a large
    share of the rows.  Without ``dedupe`` each row is encoded in place, which
    for the cheap built-in encoder avoids two shuffles.
    """
    if not dedupe:
        return passage_rows.withColumn("vector", hash_vector(F.col("passage"), dims))
    keyed = passage_rows.withColumn("_h", F.unhex(F.sha2("passage", 256)))
    texts = keyed.groupBy("_h").agg(F.any_value("passage").alias("_t"))
    vectors = texts.select("_h", hash_vector(F.col("_t"), dims).alias("vector"))
    return keyed.join(vectors, "_h").drop("_h")


def question_vectors(questions: DataFrame, dims: int = settings.DIMS) -> DataFrame:
    """Dense built-in vectors of valid, trimmed questions."""
    return questions.select("query_id", hash_vector(F.col("question"), dims).alias("vector"))


def right_shape(v: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` elements, none of them null or NaN."""
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    return v.isNotNull() & (F.size(v) == dims) & ~F.coalesce(bad, F.lit(False))


def vector_dims_check(vectors: DataFrame, key: str, column: str, dims: int) -> DataFrame:
    """Shape check: ``dims_found`` and ``ok`` (right length, no null or NaN element)."""
    v = F.col(column)
    return vectors.select(
        key,
        F.when(v.isNotNull(), F.size(v)).cast("int").alias("dims_found"),
        right_shape(v, dims).alias("ok"),
    )


def embedding_request_json(passage_rows: DataFrame, model: str = settings.EMBED_MODEL) -> DataFrame:
    """JSON request body per passage: ``{"model", "prompt"}``."""
    return passage_rows.select(
        "id", "chunk_no",
        F.to_json(F.struct(F.lit(model).alias("model"), F.col("passage").alias("prompt"))).alias("request"))


_EMBED_RESPONSE = "embedding array<double>, _corrupt string"


def decode_embedding_responses(responses: DataFrame, dims: int = settings.DIMS) -> DataFrame:
    """Vectors from recorded model responses, with a reason for each reject.

    ``status`` when the call failed, ``parse`` when the body is not JSON with an
    array of numbers under ``embedding``, ``dims`` when the length is wrong.
    """
    parsed = F.from_json(F.col("response"), _EMBED_RESPONSE, {"columnNameOfCorruptRecord": "_corrupt"})
    emb = parsed["embedding"]
    malformed = (parsed.isNull() | parsed["_corrupt"].isNotNull() | emb.isNull()
                 | F.coalesce(F.exists(emb, lambda x: x.isNull()), F.lit(False)))
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(malformed, F.lit("parse"))
              .when(F.size(emb) != dims, F.lit("dims")))
    return (responses.select("request_id", "model", emb.alias("_v"), reason.alias("reason"))
            .select("request_id", "model",
                    F.when(F.col("reason").isNull(), F.col("_v")).alias("vector"),
                    F.col("reason").isNull().alias("valid"), "reason"))
