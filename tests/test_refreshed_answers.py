"""Answers from the stored enriched table: from a crawl, and again after document changes."""

from pyspark.sql import functions as F

from quarry.plans import jobs

PAGES = "page_no long, url string, fetched_at timestamp, links array<string>, html string"


def test_crawl_to_answers_on_made_up_pages(spark, tmp_path):
    page = lambda title, text: f"<html><title>{title}</title><article><p>{text}</p></article></html>"
    site = "https://site.example"
    rows = [(1, f"{site}/", ["/cats", f"{site}/private/dogs", "ftp://site.example/birds", "birds"], page("Home", "Welcome to all animals.")),
            (2, f"{site}/cats", ["/"], page("Old", "Nothing here.")), (3, f"{site}/cats/", [], page("Cats", "Cats purr &amp; sleep. They hunt mice.")),
            (4, f"{site}/private/dogs", [], page("Dogs", "Dogs bark.")), (5, f"{site}/lonely", [], page("Lonely", "Cats purr, and no link leads here.")), (6, f"{site}/birds", [], page("Birds", "Do cats purr? Birds sing."))]
    save = lambda name, table: table.write.parquet(f"{tmp_path}/{name}.parquet")
    save("site_pages", spark.createDataFrame([(n, url, None, links, html) for n, url, links, html in rows], PAGES)
         .withColumn("fetched_at", F.timestamp_seconds(F.col("page_no") * 1_000)))
    save("seed_domains", spark.createDataFrame([(site, [f"{site}/"], 2)], "domain string, seed_urls array<string>, max_crawl_depth int"))
    save("crawl_rules", spark.createDataFrame([("site.example", 1, "deny", "begins", "/private")], "domain string, rule_no int, policy string, type string, pattern string"))
    save("questions", spark.createDataFrame([(7, " Do cats purr? ", "api"), (8, " ", "api")], "query_id long, text string, channel string"))
    (row,) = jobs.crawl_to_answers(spark, str(tmp_path)).collect()
    assert (row.query_id, row.sources[0], len(row.sources)) == (7, f"{site}/cats/", 2)
    assert row.answer == "Cats purr & sleep." and "Dogs" not in row.prompt and "lonely" not in str(row.sources)
