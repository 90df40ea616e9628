"""Search as a table inside a caller's own SQL.

``spark.sql`` fills braces in a text with the objects passed to it.  A
:class:`SearchTable` passed as ``hits`` stands for the search: what follows the
colon in ``{hits:...}`` is a condition on the documents, which applies before
the best are taken.  Spark alone reads and checks the SQL::

    search = SearchTable(questions, documents)
    spark.sql("SELECT query_id, id, score FROM {hits:lang = 'en' AND depth < 3} WHERE rank = 1", hits=search)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import settings
from quarry.plans.search import passage_codes, question_codes, top_documents

# How many questions of each channel find documents on each host, among English documents.
HITS_BY_CHANNEL_AND_HOST = """
SELECT q.channel, d.url_host, count(DISTINCT h.query_id) AS questions, count(*) AS hits, CAST(max(h.score) AS FLOAT) AS best_score
FROM {hits:lang = 'en'} h JOIN {questions} q ON q.query_id = h.query_id JOIN {documents} d ON d.id = h.id
GROUP BY q.channel, d.url_host
"""


class SearchTable:
    """The best ``k`` documents for each question, as a table (query_id, rank, id, score) in SQL texts.

    ``documents`` holds one row per ``id`` with a ``body``; a condition may read
    any of its columns.  Each use in a text makes a temporary view, which
    :meth:`clear` drops; results made before then stay valid.
    """

    def __init__(self, questions: DataFrame, documents: DataFrame, k: int = settings.K):
        self.questions, self.documents, self.k = questions, documents, k
        self.views: list[str] = []

    def __format__(self, condition: str) -> str:
        docs = self.documents.where(condition) if condition.strip() else self.documents
        found = top_documents(docs.sparkSession, passage_codes(docs), question_codes(self.questions), self.k)
        name = f"search_{uuid.uuid4().hex}"
        found.select(F.col("q").alias("query_id"), "rank", F.col("doc").alias("id"), "score").createOrReplaceTempView(name)
        self.views.append(name)
        return name

    def clear(self) -> None:
        while self.views:
            self.documents.sparkSession.catalog.dropTempView(self.views.pop())


def sql_search(spark: SparkSession, text: str, questions: DataFrame, documents: DataFrame, k: int = settings.K) -> DataFrame:
    """The result of an SQL text over ``{hits}`` or ``{hits:condition}``, ``{questions}`` and ``{documents}``.

    A faulty text raises Spark's own error.
    """
    hits = SearchTable(questions, documents, k)
    try:
        return spark.sql(text, hits=hits, questions=questions, documents=documents)
    finally:
        hits.clear()
