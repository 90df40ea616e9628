"""Validation of the question table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_blank_strict, strict_trim


def valid_questions(questions: DataFrame) -> DataFrame:
    """One row per question: trimmed ``question`` when usable, else a ``reason``.

    A question is usable when its text is not null and stays non-empty after
    removing characters U+0000..U+0020 from both ends.  Repeated texts keep
    their own ``query_id``; case and inner spacing are kept.
    """
    text = F.col("text")
    blank = is_blank_strict(text)
    return questions.select(
        "query_id",
        F.when(~blank, strict_trim(text)).alias("question"),
        (~blank).alias("valid"),
        F.when(text.isNull(), F.lit("null")).when(blank, F.lit("blank")).alias("reason"),
    )


def rejected_questions(checked: DataFrame) -> DataFrame:
    """The side output of :func:`valid_questions`: rows that cannot be searched."""
    return checked.where(~F.col("valid"))


def usable_questions(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("valid")).select("query_id", "question")
