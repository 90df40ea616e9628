"""The current crawl index: one row per document id, and paging over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import is_blank_strict
from quarry.operators.running import with_running_total


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per non-null ``key``: the greatest by ``order``, then by the
    remaining columns, with nulls lowest.

    Uses ``max(struct(...))`` per key instead of a window, so Spark combines
    rows map-side before the shuffle: a key holding a large share of the rows
    is reduced to one row per input partition before it is moved.  The output
    is hash-partitioned by ``key``, which later per-key steps reuse.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in cols if c != key])


CURRENT_ORDER = ["last_crawled_at", "body", "title"]


def latest_documents(crawl_docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each crawled document.

    Null ids are dropped.  Per id the row with the latest ``last_crawled_at``
    wins, then the greatest body, then the greatest title (code-point order,
    null lowest).  Values pass through unchanged, so the function is
    idempotent.

    ``columns`` names the columns a caller needs (``id`` always comes
    first).  The winner is picked inside one aggregate over a struct of the
    carried columns, which the optimizer cannot prune afterwards; naming the
    columns keeps the scan to them and the ranking columns.
    """
    if columns is None:
        return latest_by_key(crawl_docs, "id", CURRENT_ORDER)
    keep = ["id"] + [c for c in columns if c != "id"]
    carried = keep + [c for c in CURRENT_ORDER if c not in keep]
    return latest_by_key(crawl_docs.select(*carried), "id", CURRENT_ORDER).select(*keep)


def rejected_documents(crawl_docs: DataFrame) -> DataFrame:
    """Rows the index cannot key: those without an id."""
    return crawl_docs.where(F.col("id").isNull())


def scan_page(crawl_docs: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """One page of the crawl index in a repeatable order.

    Rows with an id, repeats included, ordered by id, last_crawled_at and body
    (null first); ``pos`` is the 0-based position.  Rows are counted per id
    first, which tells the few ids on the page and how many rows are ahead of
    each.  Only the rows of these ids are read in full and put in order, so a
    page far down costs no more than the first.
    """
    rows = crawl_docs.where(F.col("id").isNotNull())
    ids = with_running_total(rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")), ["id"], "_n", "_ahead")
    page = ids.where((F.col("_ahead") < offset + size) & (F.col("_ahead") + F.col("_n") > offset)).select("id", "_ahead")
    order = Window.partitionBy("id").orderBy("last_crawled_at", "body", "url")
    placed = (rows.select("id", "last_crawled_at", "body", "url").join(F.broadcast(page), "id")  # ``size`` ids at most
              .withColumn("pos", F.col("_ahead") + F.row_number().over(order) - 1))
    return placed.where(F.col("pos").between(offset, offset + size - 1)).select("pos", "id", "url", "last_crawled_at")


def blank_bodies(docs: DataFrame) -> DataFrame:
    """Presence of title and body under the strict control-character trim."""
    return docs.select(
        "id",
        (~is_blank_strict(F.col("title"))).alias("title_present"),
        (~is_blank_strict(F.col("body"))).alias("body_present"),
    )
