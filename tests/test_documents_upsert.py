"""Current-document dedupe, paging and upserts."""

import datetime as dt

from quarry.operators import documents

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)
SCHEMA = "id string, title string, body string, last_crawled_at timestamp"

# Documents and changes below are made up for the tests.


def test_latest_documents_rules(spark):
    rows = [("a", "t", "old", T0), ("a", "t", "new", T1), ("a", "t", "new", T1),
            ("b", "x", None, T1), ("b", "y", "body", T1), (None, "z", "q", T1),
            ("c", None, "same", T0), ("c", "t", "same", T0), ("C", "t", "upper", T0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.title, r.body) for r in documents.latest_documents(df).collect()}
    assert got == {"a": ("t", "new"), "b": ("y", "body"), "c": ("t", "same"), "C": ("t", "upper")}
    again = documents.latest_documents(documents.latest_documents(df))
    assert sorted(again.collect()) == sorted(documents.latest_documents(df).collect())


def test_scan_pages_cover_every_row_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/crawl_docs.parquet")
    total = docs.where("id is not null").count()
    seen = []
    for offset in range(0, total + 10, 10):
        page = documents.scan_page(docs, offset, 10).collect()
        assert [r.pos for r in page] == list(range(offset, offset + len(page)))
        seen += page
    assert len(seen) == total
    assert documents.scan_page(docs, total + 5, 10).count() == 0


CHANGES = "change_id long, id string, title string, url string, body string, changed_at timestamp, batch_no int"


def _fixtures(spark):
    current = spark.createDataFrame(
        [("a", "A", "u1", "old a", T1), ("b", "B", "u2", "old b", T0)],
        "id string, title string, url string, body string, last_crawled_at timestamp")
    changes = spark.createDataFrame([
        (1, "a", "A2", "u1", "new a", T0, 0),        # late: older than the crawl
        (2, "c", "C", "u3", "new c", T1, 0),         # insert
        (3, "c", "C2", "u3", "newer c", T0, 1),      # update, late against change 2
        (4, None, "N", "u4", "nobody", T1, 1),       # rejected
        (5, "a", "A3", "u1", "last a", T1, 1),
    ], CHANGES)
    return current, changes


def test_spread_only_splits_inputs_coarser_than_the_cluster(spark):
    from quarry.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one, "id").rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread(one, "id").collect()) == list(range(100))
    many = spark.range(100).repartition(cores + 3)
    assert spread(many, "id").rdd.getNumPartitions() == cores + 3


def test_bulk_upsert_into_an_existing_index(spark, sf0001):
    from quarry.plans import jobs
    from quarry.session import fresh_dir

    base = fresh_dir(spark, "t-index")
    once = sorted(map(str, jobs.bulk_upsert(spark, sf0001, base, "one", 8).collect()))
    again = sorted(map(str, jobs.bulk_upsert(spark, sf0001, base, "two", 8).collect()))
    assert once == again == sorted(map(str, jobs.bulk_upsert(spark, sf0001).collect()))
