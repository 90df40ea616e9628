"""Crawl configuration applied as data: seed domains, ordered allow/deny rules,
page-to-document reduction, and the link graph a crawl would walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import urls
from quarry.functions.html import first_element, html_text, strip_active
from quarry.operators.documents import latest_by_key
from quarry.session import checkpointed

DEFAULT_MAX_DEPTH = 3


def apply_rules(rows: DataFrame, host: str, path: str, crawl_rules: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``rule_no`` to rows with ``host`` and ``path`` columns.

    The first rule of the host matching the path decides; no match or no
    rules allows; a row without a host is never allowed.  Copies of a
    (domain, rule_no) row count once.

    The rules are hand-written configuration.  They are read into one chain of
    conditions, so that every pattern is compiled once and pages never move.
    """
    rules = (crawl_rules.where("domain is not null and pattern is not null").dropDuplicates(["domain", "rule_no"])
             .orderBy("domain", "rule_no").collect())
    first = F.lit(None).cast("struct<allow:boolean,rule_no:int>")
    for r in reversed(rules):
        p = F.col(path)
        hit = p.startswith(r["pattern"]) if r["type"] == "begins" else p.rlike(f"^(?:{r['pattern']})\\z")
        if r["type"] in ("begins", "regex"):
            decision = F.struct(F.lit(r["policy"] == "allow").alias("allow"), F.lit(r["rule_no"]).cast("int").alias("rule_no"))
            first = F.when((F.col(host) == r["domain"]) & hit, decision).otherwise(first)
    return rows.withColumn("_r", first).select(
        *rows.columns, (F.col(host).isNotNull() & F.coalesce(F.col("_r.allow"), F.lit(True))).alias("allowed"),
        F.col("_r.rule_no").alias("rule_no"))


def url_rules(pages: DataFrame, crawl_rules: DataFrame) -> DataFrame:
    """Per page: host, path, whether the crawl rules allow it and the deciding rule."""
    parts = pages.select("page_id", urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    return apply_rules(parts, "host", "path", crawl_rules)


def seed_hosts(seed_domains: DataFrame) -> DataFrame:
    return seed_domains.select(urls.host(F.col("domain")).alias("host")).where(F.col("host").isNotNull()).distinct()


def seed_domain_filter(pages: DataFrame, seed_domains: DataFrame) -> DataFrame:
    """Pages whose host is a seed domain's host; relative urls never match."""
    rows = pages.select("page_id", "url", urls.host(F.col("url")).alias("host"))
    return rows.join(seed_hosts(seed_domains), "host", "left_semi").select("page_id", "url", "host")


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Title and plain body text of every page with HTML."""
    clean = strip_active(F.col("html"))
    return pages.where(F.col("html").isNotNull()).select(
        "page_id",
        html_text(first_element(clean, "title")).alias("title"),
        html_text(first_element(clean, "article")).alias("body"))


def ingest_crawl(pages: DataFrame, crawl_rules: DataFrame, seed_domains: DataFrame) -> DataFrame:
    """Crawl-index documents from fetched pages.

    Keeps status 200 pages with HTML on seed hosts that the rules allow; the
    latest fetch of each url wins (then the greatest page_id).  Filters run
    before the one shuffle (on url), and HTML is reduced only for the winners.
    """
    base = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "url", "fetched_at", "html",
        urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    seeded = base.join(seed_hosts(seed_domains), "host", "left_semi")
    allowed = apply_rules(seeded, "host", "path", crawl_rules).where(F.col("allowed"))
    latest = latest_by_key(allowed.select("url", "fetched_at", "page_id", "host", "html"), "url",
                           ["fetched_at", "page_id"])
    clean = strip_active(F.col("html"))
    return latest.select(
        F.col("page_id").cast("string").alias("id"), "url", "host",
        html_text(first_element(clean, "title")).alias("title"),
        html_text(first_element(clean, "article")).alias("body"),
        "fetched_at")


# ---------------------------------------------------------------- link graph

def graph_nodes(current: DataFrame) -> DataFrame:
    """(node, host, links, depth) per current document; node = host + path without trailing '/'."""
    h = urls.host(F.col("url"))
    return current.select(
        F.concat(h, urls.node_path(urls.path(F.col("url")))).alias("node"), h.alias("host"), "links", "depth",
        "id").where(F.col("host").isNotNull())


def graph_links(nodes: DataFrame) -> DataFrame:
    """(src, src_id, src_depth, host, path, dst) for every link of every node, resolved."""
    exploded = nodes.select("node", "id", "depth", "host", F.explode("links").alias("link"))
    lh, lp = urls.resolve(F.col("link"), F.col("host"))
    return exploded.select(
        F.col("node").alias("src"), F.col("id").alias("src_id"), F.col("depth").alias("src_depth"),
        F.col("host").alias("src_host"), lh.alias("host"), lp.alias("path"),
    ).where(F.col("host").isNotNull() & F.col("path").isNotNull()).withColumn(
        "dst", F.concat(F.col("host"), urls.node_path(F.col("path"))))


def crawl_reachability(spark: SparkSession, current: DataFrame, seed_domains: DataFrame,
                       crawl_rules: DataFrame) -> DataFrame:
    """(domain, url, depth): nodes a crawl from each domain's seeds reaches, at their least depth.

    Breadth-first: one join of the frontier with the edge table per level, up
    to the greatest configured depth; each level is checkpointed to the
    cluster's checkpoint folder so lineage stays short and a lost executor
    recomputes one level, not the whole walk.
    """
    nodes = graph_nodes(current)
    node_set = nodes.select("node").distinct()
    links = graph_links(nodes).where(F.col("host") == F.col("src_host"))
    allowed = apply_rules(links, "host", "path", crawl_rules).where(F.col("allowed"))
    edges = allowed.select("src", "dst").distinct().join(node_set.withColumnRenamed("node", "dst"), "dst", "left_semi")
    edges = checkpointed(edges)

    domains = seed_domains.select(
        "domain", F.coalesce(F.col("max_crawl_depth"), F.lit(DEFAULT_MAX_DEPTH)).alias("max_depth"), "seed_urls")
    seeds = domains.select("domain", "max_depth", F.explode("seed_urls").alias("seed")).select(
        "domain", "max_depth",
        F.concat(urls.host(F.col("seed")), urls.node_path(urls.path(F.col("seed")))).alias("url"))
    reached = seeds.join(node_set.withColumnRenamed("node", "url"), "url", "left_semi").select(
        "domain", "url", F.lit(0).alias("depth"), "max_depth").distinct()
    reached = checkpointed(reached)
    levels = domains.agg(F.max("max_depth")).first()[0] or 0
    frontier = reached
    for d in range(1, levels + 1):
        step = (frontier.where(F.col("max_depth") >= d)
                .join(edges, frontier["url"] == edges["src"])
                .select("domain", F.col("dst").alias("url"), F.lit(d).alias("depth"), "max_depth").distinct())
        frontier = checkpointed(step.join(reached, ["domain", "url"], "left_anti"))
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
    return reached.select("domain", "url", F.col("depth").cast("int").alias("depth"))


def uncrawled_links(current: DataFrame, crawl_rules: DataFrame) -> DataFrame:
    """Crawl frontier: allowed links on ruled hosts that are not yet documents.

    One row per (host, path) with the number of distinct linking documents
    and the smallest linking depth plus one; counts are combined map-side, so
    a heavily linked host costs no more than others.
    """
    nodes = graph_nodes(current)
    node_set = nodes.select(F.col("node").alias("dst")).distinct()
    ruled = crawl_rules.select(F.col("domain").alias("host")).distinct()
    links = graph_links(nodes).join(ruled, "host", "left_semi")
    allowed = apply_rules(links, "host", "path", crawl_rules).where(F.col("allowed"))
    fresh = allowed.join(node_set, "dst", "left_anti")
    return fresh.groupBy("host", urls.node_path(F.col("path")).alias("path")).agg(
        F.countDistinct("src_id").alias("n_sources"),
        (F.min("src_depth") + 1).cast("int").alias("min_depth"))
