"""URL rules, seed domains, HTML reduction and the crawl frontier."""

import datetime as dt

from quarry.operators import crawl

# Pages, urls, rules and links below are made up for the tests.
RULES = [("proposals.example.org", 1, "allow", "begins", "/proposals"),
         ("proposals.example.org", 2, "deny", "regex", ".*"),
         ("proposals.example.org", 2, "deny", "regex", ".*"),
         ("wiki.example.org", 1, "deny", "regex", "(?i).*/faq/.*")]


def _rules(spark):
    return spark.createDataFrame(RULES, "domain string, rule_no int, policy string, type string, pattern string")


def test_url_rules(spark):
    urls = [(1, "https://proposals.example.org/proposals/1?lang=de#x"), (2, "https://PROPOSALS.example.org:8443/faq/2"),
            (3, "https://wiki.example.org/FAQ/3/"), (4, "https://wiki.example.org/docs"), (5, "/proposals/5"),
            (6, "http://other.example.com")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.allowed, r.rule_no) for r in crawl.url_rules(pages, _rules(spark)).collect()}
    assert got == {
        1: ("proposals.example.org", "/proposals/1", True, 1),
        2: ("proposals.example.org", "/faq/2", False, 2),
        3: ("wiki.example.org", "/FAQ/3/", False, 1),
        4: ("wiki.example.org", "/docs", True, None),
        5: (None, "/proposals/5", False, None),
        6: ("other.example.com", "/", True, None),
    }


def test_seed_filter(spark):
    pages = spark.createDataFrame([(1, "http://Wiki.example.org:443/a"), (2, "/a"), (3, "https://x.org/")],
                                  "page_id long, url string")
    seeds = spark.createDataFrame([("https://wiki.example.org", ["https://wiki.example.org/a"], None)],
                                  "domain string, seed_urls array<string>, max_crawl_depth int")
    assert [(r.page_id, r.host) for r in crawl.seed_domain_filter(pages, seeds).collect()] == [(1, "wiki.example.org")]


HTML = ("<html><head><TITLE>Caf&eacute; &amp; more</TITLE><style>p{}</style></head><body><nav>menu</nav>"
        "<!-- <article>fake</article> --><article><p> One &lt;b&gt; two&#233;.</p>\n<p>Three<script>x=1</script>"
        " four.　</p></article></body></html>")


def test_pages_to_documents(spark):
    pages = spark.createDataFrame([(1, HTML), (2, "<p>no title or article</p>"), (3, None)],
                                  "page_id long, html string")
    got = {r.page_id: (r.title, r.body) for r in crawl.pages_to_documents(pages).collect()}
    assert got == {1: ("Café & more", "One <b> twoé. Three four."), 2: (None, None)}


def test_comment_marks_inside_scripts_are_no_comments(spark):
    page = '<title>t</title><script>a = "<!--"</script><article>kept</article><!-- <script> --><p>x</p><!-- </script> -->'
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert [(r.title, r.body) for r in crawl.pages_to_documents(pages).collect()] == [("t", "kept")]


def test_ingest_keeps_latest_allowed_fetch(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    pages = spark.createDataFrame([
        (1, "https://proposals.example.org/proposals/1", 200, t0, HTML),
        (2, "https://proposals.example.org/proposals/1", 200, t1, HTML.replace("One", "Uno")),
        (3, "https://proposals.example.org/faq/1", 200, t1, HTML),
        (4, "https://proposals.example.org/proposals/9", 404, t1, None),
    ], "page_id long, url string, status int, fetched_at timestamp, html string")
    seeds = spark.createDataFrame([("https://proposals.example.org", [], 3)],
                                  "domain string, seed_urls array<string>, max_crawl_depth int")
    got = crawl.ingest_crawl(pages, _rules(spark), seeds).collect()
    assert [(r.id, r.host, r.body.split()[0]) for r in got] == [("2", "proposals.example.org", "Uno")]


def test_reachability_and_frontier(spark):
    docs = spark.createDataFrame([
        ("a", "https://proposals.example.org/proposals/0", ["/proposals/1", "/faq/1", "https://x.org/proposals/2"], 0),
        ("b", "https://proposals.example.org/proposals/1/", ["/proposals/2", "/proposals/0"], 1),
        ("c", "https://proposals.example.org/proposals/2", ["/proposals/3"], 2),
        ("d", "https://proposals.example.org/proposals/3", [], 3),
    ], "id string, url string, links array<string>, depth int")
    seeds = spark.createDataFrame([("https://proposals.example.org", ["https://proposals.example.org/proposals/0"], 2)],
                                  "domain string, seed_urls array<string>, max_crawl_depth int")
    reached = {r.url: r.depth for r in crawl.crawl_reachability(spark, docs, seeds, _rules(spark)).collect()}
    assert reached == {"proposals.example.org/proposals/0": 0, "proposals.example.org/proposals/1": 1,
                       "proposals.example.org/proposals/2": 2}
    frontier = docs.withColumn("links", docs["links"])
    got = {(r.host, r.path): (r.n_sources, r.min_depth) for r in crawl.uncrawled_links(frontier, _rules(spark)).collect()}
    assert got == {}


def test_reachability_equals_reference_sql_with_seeds_from_the_index(spark, sf001):
    """Seeds taken from real index urls (the stored seeds point at no document), walk compared with DuckDB."""
    from pyspark.sql import functions as F

    from compare import difference, duck
    from quarry.plans import jobs, reference_sql
    from quarry.session import fresh_dir

    folder = fresh_dir(spark, "t-crawl-tables")
    docs = spark.read.parquet(f"{sf001}/crawl_docs.parquet")
    rules = spark.read.parquet(f"{sf001}/crawl_rules.parquet")
    docs.write.parquet(f"{folder}/crawl_docs.parquet")
    spark.read.parquet(f"{sf001}/site_pages.parquet").write.parquet(f"{folder}/site_pages.parquet")
    rules.write.parquet(f"{folder}/crawl_rules.parquet")
    seeds = (spark.read.parquet(f"{sf001}/seed_domains.parquet").alias("s")
             .join(docs.where(F.col("url_path").startswith("/proposals") | F.col("url_path").startswith("/docs")
                              | F.col("url_path").startswith("/news")).alias("d"),
                   F.col("d.url_host") == F.regexp_extract("s.domain", "://([^/:]+)", 1), "left")
             .groupBy("s.domain", "s.max_crawl_depth")
             .agg(F.coalesce(F.slice(F.array_sort(F.collect_set("d.url")), 1, 5), F.array()).alias("seed_urls"))
             .select("domain", "seed_urls", "max_crawl_depth"))
    seeds.write.parquet(f"{folder}/seed_domains.parquet")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    got = jobs.crawl_reachability(spark, folder)
    assert got.count() > 0
    same, only_spark, only_duck = difference(got, duck(folder), reference_sql.CRAWL_REACHABILITY)
    assert same and only_spark == [] and only_duck == []


def _python_page_text(html_text, name):
    import html
    import re

    ends = {"<!--": r"-->", "<script": r"(?i)</script\s*>", "<style": r"(?i)</style\s*>"}
    doc, at = "", 0
    while begin := re.compile(r"(?i)<!--|<script\b|<style\b").search(html_text, at):
        end = re.compile(ends[begin.group().lower()]).search(html_text, begin.end())
        doc += html_text[at : begin.start() if end else begin.end()]
        at = end.end() if end else begin.end()
    doc += html_text[at:]
    m = re.search(rf"(?is)<{name}\b[^>]*>(.*?)</{name}\s*>", doc)
    if m is None:
        return None
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", m.group(1))).split())


def test_pages_to_documents_matches_plain_python(spark, data_dir):
    import os

    from quarry.plans import jobs

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            continue
        pages = spark.read.parquet(f"{folder}/crawl_pages.parquet").where("html is not null").collect()
        expected = {p.page_id: (_python_page_text(p.html, "title"), _python_page_text(p.html, "article"))
                    for p in pages}
        got = {r.page_id: (r.title, r.body) for r in jobs.pages_to_documents(spark, folder).collect()}
        assert got == expected, name


def test_ingest_keeps_the_fetches_the_reference_sql_keeps(spark, data_dir):
    import os

    from compare import difference, duck
    from quarry.plans import jobs, reference_sql

    for name in ("sf0.001", "sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            continue
        kept = jobs.ingest_crawl(spark, folder).drop("title", "body")
        same, only_spark, only_duck = difference(kept, duck(folder), reference_sql.INGEST_CRAWL_KEPT_FETCHES)
        assert same and only_spark == [] and only_duck == [], name
