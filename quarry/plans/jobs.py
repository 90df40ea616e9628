"""Ready-to-run jobs over a table folder.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns the result as a DataFrame.  Jobs with
side outputs (rejects, quarantines, written tables) write them to fresh
folders under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import is_blank_strict, strict_trim
from quarry.functions.vectors import hash_vector
from quarry.operators import chunking, crawl, documents, embedding, generation, grounding, responses, upsert, vector_index, vector_store
from quarry.operators.knn import recall_against_exact, recall_per_query
from quarry.operators.matching import contains_any
from quarry.operators.questions import rejected_questions, usable_questions, valid_questions as check_questions
from quarry.plans import answer, enrich, search, sql_search as sql
from quarry.session import checkpointed, fresh_dir
from quarry.sources import schema as schemas
from quarry.sources.split_table import create_split, piece_folders, read_split, upsert_split
from quarry.sources.tables import read_table, spread
from quarry.sources.versioned import commit, read_current, step_committed
from quarry.streaming import jobs as incremental

log = logging.getLogger(__name__)


def _side_output(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Write a side output (rejects, quarantine) to a fresh shared folder; return its path."""
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    log.info("%s written to %s", name, path)
    return path


def _current(spark, folder, columns=None):
    return documents.latest_documents(read_table(spark, folder, "crawl_docs"), columns)


def _passages(spark, folder):
    return chunking.passages(_current(spark, folder, ["id", "body"]))


# ---------------------------------------------------------------- documents and chunks

def latest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every crawled document."""
    return _current(spark, folder)


def scan_page(spark: SparkSession, folder: str, offset: int = 0, size: int = 10) -> DataFrame:
    """One page of the crawl index in a repeatable order."""
    return documents.scan_page(read_table(spark, folder, "crawl_docs"), offset, size)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each current body as sentences, in order."""
    return chunking.split_sentences(_current(spark, folder, ["id", "body"])).select(
        "id", F.col("sentence_no").cast("int"), "sentence")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every sentence, as the passage limit counts them."""
    return chunking.word_counts(split_sentences(spark, folder))


def passages(spark: SparkSession, folder: str) -> DataFrame:
    """Current bodies packed into passages of at most 300 words."""
    return _passages(spark, folder)


def nested_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's passages as one ordered list."""
    return chunking.nested_chunks(_current(spark, folder, ["id", "body"]))


def passage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passages and words per current document."""
    return chunking.passage_counts(_current(spark, folder, ["id", "url", "body"]))


def oversize_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages over the limit because one sentence is."""
    return chunking.oversize_passages(_current(spark, folder, ["id", "url", "body"]))


def blank_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each current document has a title and a body."""
    return documents.blank_bodies(_current(spark, folder, ["id", "title", "body"]))


def host_passage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, passages and words per host, to size enrichment work."""
    return chunking.host_passage_stats(_current(spark, folder, ["url_host", "body"]))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many passages repeat, and so need embedding once only."""
    return chunking.distinct_passages(_passages(spark, folder))


def enrich_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Totals that the enrichment job reports."""
    return enrich.enrich_progress(read_table(spark, folder, "crawl_docs"))


# ---------------------------------------------------------------- schema

def read_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl index schema as rows."""
    return schemas.read_schema(spark, read_table(spark, folder, "crawl_docs"))


def merge_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The index mapping with the fields that enrichment adds."""
    return schemas.merge_schema(read_table(spark, folder, "index_mappings"))


def create_enriched_target(spark: SparkSession, folder: str) -> DataFrame:
    """An empty enriched table; refuses to touch one that exists."""
    target = fresh_dir(spark, "enriched-target")
    return schemas.create_enriched_target(spark, read_table(spark, folder, "crawl_docs").schema, target)


def typed_target(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """An empty enriched table with the types of the merged mapping, unless the crawl index clashes with them."""
    columns = schemas.typed_target(spark, schemas.merge_schema(read_table(spark, folder, "index_mappings")),
                                   read_table(spark, folder, "crawl_docs").schema, target or fresh_dir(spark, "typed-target"))
    for row in columns.where("clash").collect():
        log.warning("%s is %s, but the mapping declares %s; no target was created", row.field, row.type, row.declared)
    return columns


# ---------------------------------------------------------------- embeddings

def hash_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage encoded by the built-in encoder, as sparse rows."""
    return embedding.hash_embed(_passages(spark, folder), ["id", "chunk_no"], "passage")


def title_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A vector for each title that is not blank."""
    return embedding.title_embedding(_current(spark, folder, ["id", "title"]))


def passage_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A vector for each passage; equal passages are encoded once."""
    return embedding.passage_embedding(_passages(spark, folder)).select("id", "chunk_no", "vector")


def passage_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per passage with its document's fields and its vector."""
    rows = chunking.passages(_current(spark, folder, ["id", "title", "url", "body"]), keep=("title", "url"))
    return rows.select("id", "chunk_no", "title", "url", "passage",
                       hash_vector(F.col("passage")).alias("vector"))


def question_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A vector for each valid question."""
    qs = usable_questions(check_questions(read_table(spark, folder, "questions")))
    return embedding.question_vectors(qs)


def vector_dims_check(spark: SparkSession, folder: str, dims: int = 64) -> DataFrame:
    """Which shared vectors have the right shape; others are also written apart."""
    checked = embedding.vector_dims_check(read_table(spark, folder, "embeddings"), "vec_id", "embedding", dims)
    _side_output(spark, checked.where(~F.col("ok")), "vector-rejects")
    return checked


def embedding_request_json(spark: SparkSession, folder: str) -> DataFrame:
    """The request that an embedding model gets for each passage."""
    return embedding.embedding_request_json(_passages(spark, folder))


def decode_embedding_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors from recorded model responses, with a reason for each reject."""
    decoded = embedding.decode_embedding_responses(read_table(spark, folder, "embed_responses"))
    _side_output(spark, decoded.where(~F.col("valid")), "embedding-rejects")
    return decoded


# ---------------------------------------------------------------- questions and search

def valid_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions trimmed and checked; unusable ones are also written apart."""
    checked = check_questions(read_table(spark, folder, "questions"))
    _side_output(spark, rejected_questions(checked), "question-rejects")
    return checked


def batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best 3 current documents for every valid question."""
    return search.batch_search(spark, read_table(spark, folder, "questions"), read_table(spark, folder, "crawl_docs"))


def result_listing(spark: SparkSession, folder: str, debug: bool = False) -> DataFrame:
    """Search results as a user sees them; bodies only with ``debug``."""
    return search.result_listing(batch_search(spark, folder), debug)


def hit_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passage that made each hit match."""
    return search.hit_passages(spark, read_table(spark, folder, "questions"), read_table(spark, folder, "crawl_docs"))


def title_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best 3 documents for every valid question by title."""
    return search.title_search(spark, read_table(spark, folder, "questions"), read_table(spark, folder, "crawl_docs"))


def filtered_search(spark: SparkSession, folder: str, host: str = "proposals.example.org") -> DataFrame:
    """The batch search within one host."""
    return search.batch_search(spark, read_table(spark, folder, "questions"), read_table(spark, folder, "crawl_docs"),
                               doc_filter=F.col("url_host") == host, filter_columns=("url_host",))


def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best 3 documents for every valid question by words and vector together."""
    return search.hybrid_search(spark, read_table(spark, folder, "questions"), read_table(spark, folder, "crawl_docs"))


def sql_search(spark: SparkSession, folder: str, text: str = sql.HITS_BY_CHANNEL_AND_HOST) -> DataFrame:
    """A caller's own SQL over the questions, the current documents and the search between them."""
    return sql.sql_search(spark, text, read_table(spark, folder, "questions"), _current(spark, folder))


def parent_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Every question and document that match at all, with the best passage."""
    return search.parent_collapse(spark, read_table(spark, folder, "questions"),
                                  read_table(spark, folder, "crawl_docs"))


def approx_batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """The batch search by shortlist; its recall is written apart."""
    hits, recall = search.approx_batch_search(spark, read_table(spark, folder, "questions"),
                                              read_table(spark, folder, "crawl_docs"), with_recall=True)
    _side_output(spark, recall, "approx-search-recall")
    return hits


def approx_search_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per question, how many exact hits the shortlist search finds."""
    return search.approx_search_recall(spark, read_table(spark, folder, "questions"),
                                       read_table(spark, folder, "crawl_docs"))


def stored_index_search(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The batch search through a stored index that is kept current by every batch of changes and read only in part.

    The index stays in ``base`` for later searches.  Recall against the exact
    search and the share of passages read are written apart.
    """
    base, changes = base or fresh_dir(spark, "passage-index"), read_table(spark, folder, "doc_changes")
    vector_index.create_index(spark, search.passage_codes(_current(spark, folder, ["id", "body"])), base)
    for (batch,) in changes.select("batch_no").distinct().orderBy("batch_no").collect():
        docs = upsert.last_changes(changes.where(F.col("batch_no") == batch)).select("id", "body")
        vector_index.update_index(spark, docs, search.passage_codes(docs), base, f"changes-{batch}")
    questions = search.question_codes(read_table(spark, folder, "questions"))
    found = checkpointed(vector_index.search_index(spark, base, questions))

    live = vector_index.read_index(spark, base)
    exact = search.top_documents(spark, live, questions)
    recall = recall_per_query(found.select(F.col("query_id").alias("q"), F.explode("ids").alias("doc")), exact).agg(F.avg("recall").alias("recall"))
    read = found.agg((F.avg("passages_read") / F.lit(max(1, live.count()))).alias("share_read"))
    _side_output(spark, recall.crossJoin(read), "index-search-recall")
    return found


def _whole_vectors(spark: SparkSession, folder: str, dims: int) -> DataFrame:
    return read_table(spark, folder, "embeddings").where(embedding.right_shape(F.col("embedding"), dims))


def knn_dense(spark: SparkSession, folder: str, dims: int = 64) -> DataFrame:
    """The 3 most similar other vectors of each shared vector."""
    return search.knn_vectors(spark, _whole_vectors(spark, folder, dims), key="vec_id", column="embedding", dims=dims)


def _approximate_and_exact(spark: SparkSession, folder: str, dims: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Approximate neighbours, and both results as (q, doc) pairs for their comparison."""
    vectors = _whole_vectors(spark, folder, dims)
    approx = checkpointed(search.knn_vectors(spark, vectors, key="vec_id", column="embedding", dims=dims, approximate=True))
    exact = search.knn_vectors(spark, vectors, key="vec_id", column="embedding", dims=dims)
    pairs = [x.select(F.col("vec_id").alias("q"), F.col("neighbour_id").alias("doc")) for x in (approx, exact)]
    return approx, *pairs


def knn_approx(spark: SparkSession, folder: str, dims: int = 64) -> DataFrame:
    """The same by shortlist; its recall is written apart."""
    approx, found, exact = _approximate_and_exact(spark, folder, dims)
    _side_output(spark, recall_against_exact(found, exact), "knn-recall")
    return approx


def knn_approx_recall(spark: SparkSession, folder: str, dims: int = 64) -> DataFrame:
    """Per vector, how many of its nearest neighbours the shortlist search finds."""
    _, found, exact = _approximate_and_exact(spark, folder, dims)
    return recall_per_query(found, exact).select(F.col("q").alias("vec_id"), "exact", F.col("matched").alias("found"), "recall")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best 3 shared documents for each benchmark item."""
    return search.benchmark_search(spark, read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


def quality_filtered_search(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark search among good documents only."""
    good = search.good_documents(read_table(spark, folder, "labels"))
    return search.benchmark_search(spark, read_table(spark, folder, "benchmark"),
                                   read_table(spark, folder, "documents"), doc_filter=good)


def benchmark_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Whether search finds the documents that hold a benchmark item."""
    bench = read_table(spark, folder, "benchmark")
    docs = spread(read_table(spark, folder, "documents"), "doc_id")
    items = bench.select("item_id", F.when(~is_blank_strict(F.col("text")), strict_trim(F.col("text"))).alias("t"))
    planted = contains_any(docs, "doc_id", "text", items, "item_id", "t").select(
        F.col("pattern_id").alias("item_id"), "doc_id")
    hits = search.benchmark_search(spark, bench, docs).select("item_id", "doc_id", "rank")
    found = planted.join(hits, ["item_id", "doc_id"], "left")
    per_item = found.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("planted"), F.count("rank").cast("int").alias("found"),
        F.min("rank").cast("int").alias("best_rank"))
    return bench.select("item_id").join(per_item, "item_id", "left").select(
        "item_id", F.coalesce("planted", F.lit(0)).cast("bigint").alias("planted"),
        F.coalesce("found", F.lit(0)).cast("int").alias("found"), "best_rank")


# ---------------------------------------------------------------- responses and answers

def shred_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved search responses as hit rows; broken ones are written apart."""
    raw = read_table(spark, folder, "search_responses")
    _side_output(spark, responses.quarantined_responses(raw), "response-quarantine")
    return responses.shred_search_responses(raw)


def strict_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rows of those saved responses whose hits all have a title and a url."""
    hits, in_error = responses.strict_search_hits(read_table(spark, folder, "search_responses"))
    _side_output(spark, in_error, "responses-in-error")
    return hits


def blank_filter_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Which hit bodies are blank and so left out of a context."""
    return responses.blank_filter_unicode(responses.shred_search_responses(read_table(spark, folder, "search_responses")))


def context_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved response's bodies joined into a context."""
    return responses.context_assembly(read_table(spark, folder, "search_responses"))


def _prompts(spark, folder):
    return generation.prompt_template(context_assembly(spark, folder),
                                      check_questions(read_table(spark, folder, "questions")))


def prompt_template(spark: SparkSession, folder: str) -> DataFrame:
    """The grounded prompt of each saved response."""
    return _prompts(spark, folder)


def generation_request_json(spark: SparkSession, folder: str) -> DataFrame:
    """The request that a generating model gets for each prompt."""
    return _prompts(spark, folder).select("response_id", generation.generation_request(F.col("prompt")).alias("request"))


def extractive_answer(spark: SparkSession, folder: str) -> DataFrame:
    """The built-in answer to each saved response."""
    ctx = context_assembly(spark, folder)
    qs = usable_questions(check_questions(read_table(spark, folder, "questions")))
    joined = ctx.join(qs, "query_id")
    ans, overlap = generation.extractive_answer(F.col("context"), F.col("question"))
    return joined.select("response_id", ans.alias("answer"), overlap.alias("overlap"))


def refresh_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Saved hits with their documents' current fields."""
    hits = responses.shred_search_responses(read_table(spark, folder, "search_responses"))
    raw = read_table(spark, folder, "crawl_docs")
    ids = hits.select("id").distinct()
    current = documents.latest_documents(raw.join(ids, "id", "left_semi"), ["id", "title", "url", "body"])
    return responses.refresh_hits(hits, current)


def hits_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    """Saved hits with the document text that was current when the question was asked."""
    version = lambda table, time: read_table(spark, folder, table).where("id is not null").select("id", F.col(time).alias("version_at"), "title", "body")
    hits = responses.shred_search_responses(read_table(spark, folder, "search_responses"))
    return grounding.versions_as_asked(hits, read_table(spark, folder, "questions"),
                                       version("crawl_docs", "last_crawled_at").unionByName(version("doc_changes", "changed_at")))


def answer_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources found for its question back each sentence of a recorded answer."""
    questions = read_table(spark, folder, "questions")
    usable = usable_questions(check_questions(questions)).select("query_id")
    answers = checkpointed(generation.stream_assembly(read_table(spark, folder, "gen_lines")).join(usable, "query_id", "left_semi"))
    asked = questions.join(answers.select("query_id"), "query_id", "left_semi")
    return grounding.answer_grounding(answers, search.batch_search(spark, asked, read_table(spark, folder, "crawl_docs")))


def stream_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Answers put together from recorded model output."""
    answers, quarantined = generation.stream_assembly(read_table(spark, folder, "gen_lines"), with_quarantine=True)
    _side_output(spark, quarantined, "stream-quarantine")
    return answers


def conversation_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations put together from their turns."""
    answers, quarantined = generation.conversation_assembly(read_table(spark, folder, "conversations"),
                                                            with_quarantine=True)
    _side_output(spark, quarantined, "conversation-quarantine")
    return answers


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid questions without a complete recorded answer, to be run again."""
    questions = read_table(spark, folder, "questions")
    usable = usable_questions(check_questions(questions)).select("query_id", "question").join(
        questions.select("query_id", "asked_at"), "query_id")
    return generation.unanswered_questions(usable, read_table(spark, folder, "gen_lines"))


def answers_with_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded answers beside their questions."""
    return generation.answers_with_questions(generation.stream_assembly(read_table(spark, folder, "gen_lines")),
                                             read_table(spark, folder, "questions"))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Context, prompt and answer for every valid question, written as a table."""
    answers, rejected = answer.answer_questions(spark, read_table(spark, folder, "questions"),
                                                read_table(spark, folder, "crawl_docs"))
    _side_output(spark, rejected, "answer-rejects")
    target = fresh_dir(spark, "answers")
    answers.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- enrichment

def _enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_dir(spark, "enriched")
    report = enrich.enrich_documents(spark, read_table(spark, folder, "crawl_docs"), target,
                                     fresh_dir(spark, "enrich-rejects"))
    log.info("enrichment: %s", report)
    return spark.read.parquet(report.target)


def enrich_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched document table, after a check of its target against the merged mapping."""
    merged = {r[0] for r in schemas.merge_schema(read_table(spark, folder, "index_mappings")).select("field").collect()}
    columns = {f.name for f in schemas.enriched_schema(read_table(spark, folder, "crawl_docs").schema).fields}
    if merged != columns:
        raise ValueError(f"the merged mapping and the enriched table differ in {sorted(merged ^ columns)}")
    return _enriched_table(spark, folder)


def provider_enrichment(spark: SparkSession, folder: str, make_provider: Callable, store: str | None = None, target: str | None = None) -> DataFrame:
    """Enrich the crawl index and each batch of changes with the user's own model: every text it was sent, with its vector.

    ``store`` keeps the vectors for later runs and ``target`` is the enriched
    table, brought up to date after each batch.
    """
    crawl_docs, changes = read_table(spark, folder, "crawl_docs"), read_table(spark, folder, "doc_changes")
    store, target, rejects = store or fresh_dir(spark, "vector-store"), target or fresh_dir(spark, "enriched-by-model"), fresh_dir(spark, "change-rejects")
    encode = vector_store.stored_encoder(spark, store, make_provider)
    if not step_committed(spark, target, "initial"):
        incremental.start_enriched_table(spark, encode(documents.latest_documents(crawl_docs), "initial"), target)
    for (batch,) in changes.select("batch_no").distinct().orderBy("batch_no").collect():
        incremental.upsert_changes(spark, changes.where(F.col("batch_no") == batch), crawl_docs.schema, target, rejects, f"changes-{batch}", encode, batch)
    return vector_store.stored_vectors(spark, store).select("text", "first_batch", "vector")


def validate_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """A check of every enriched document."""
    checked = enrich.validate_enriched(_enriched_table(spark, folder))
    path = fresh_dir(spark, "validated")
    checked.write.parquet(path)
    checked = spark.read.parquet(path)
    _side_output(spark, checked.where(~F.col("ok")), "enriched-rejects")
    return checked


def ndjson_bulk_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table as lines for a bulk index request."""
    enriched = _enriched_table(spark, folder)
    enrich.write_ndjson(enriched, fresh_dir(spark, "bulk-payload"))
    return enrich.ndjson_lines(enriched)


def enrich_shared_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job over the shared documents."""
    docs = search.shared_documents(read_table(spark, folder, "documents"))
    out = enrich.enrich(docs.withColumn("title", F.lit(None).cast("string")))
    out = out.select("id", "body", "lang", "source", "n_chars", "title_embedding", "body_chunks")
    target = fresh_dir(spark, "enriched-shared")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- upserts

def bulk_upsert(spark: SparkSession, folder: str, index: str | None = None, step: str = "bulk-upsert", pieces: int | None = None) -> DataFrame:
    """Apply all document changes to the index in the folder ``index``; return the index.

    Where there is no index yet, one is made from the crawled documents, split
    by id into ``pieces`` (by default one for every four partitions that the
    crawled documents are read in, 16 at least).  Later runs rewrite only the
    pieces that hold a changed id.  ``step`` names this run: running it again
    changes nothing.
    """
    changes = read_table(spark, folder, "doc_changes")
    _side_output(spark, upsert.rejected_changes(changes), "change-rejects")
    base = index or fresh_dir(spark, "crawl-index")
    merged = upsert.bulk_upsert(_current(spark, folder, ["id", "title", "url", "body", "last_crawled_at"]), changes)
    if piece_folders(spark, base):
        upsert_split(spark, changes, base, merged.schema, "id", upsert.merge_changes, step)
    else:
        pieces = pieces or max(16, read_table(spark, folder, "crawl_docs").rdd.getNumPartitions() // 4)
        create_split(spark, merged, base, "id", pieces, step)
    return read_split(spark, base, merged.schema)


def stale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrive after a newer version is known."""
    return upsert.stale_changes(_current(spark, folder, ["id", "last_crawled_at"]), read_table(spark, folder, "doc_changes"))


def upsert_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Updates, inserts and rejects per batch of changes."""
    return upsert.upsert_batch_report(_current(spark, folder, ["id", "last_crawled_at"]),
                                      read_table(spark, folder, "doc_changes"))


# ---------------------------------------------------------------- crawl

def url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which fetched pages the crawl rules allow."""
    return crawl.url_rules(read_table(spark, folder, "crawl_pages"), read_table(spark, folder, "crawl_rules"))


def seed_domain_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages of the configured domains."""
    return crawl.seed_domain_filter(read_table(spark, folder, "crawl_pages"), read_table(spark, folder, "seed_domains"))


def pages_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Title and plain text of every fetched page."""
    return crawl.pages_to_documents(read_table(spark, folder, "crawl_pages"))


def ingest_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages as crawl-index documents, written as a table."""
    docs = crawl.ingest_crawl(read_table(spark, folder, "crawl_pages"), read_table(spark, folder, "crawl_rules"),
                              read_table(spark, folder, "seed_domains"))
    target = fresh_dir(spark, "ingested")
    docs.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def crawl_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that a crawl from the seed urls reaches, over indexed and stored pages."""
    stored = read_table(spark, folder, "site_pages").select(F.col("page_no").cast("string").alias("id"), "url", "links", F.lit(0).alias("depth"))
    return crawl.crawl_reachability(spark, _current(spark, folder, ["id", "url", "links", "depth"]).unionByName(stored),
                                    read_table(spark, folder, "seed_domains"),
                                    read_table(spark, folder, "crawl_rules"))


def uncrawled_links(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed links that lead to no document yet."""
    return crawl.uncrawled_links(_current(spark, folder, ["id", "url", "links", "depth"]),
                                 read_table(spark, folder, "crawl_rules"))


def crawl_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl the seed sites over stored pages, index and enrich what is reached, and answer every question from it."""
    index, enriched, answers = (fresh_dir(spark, name) for name in ("site-index", "site-enriched", "site-answers"))
    answer.crawled_documents(spark, read_table(spark, folder, "site_pages"), read_table(spark, folder, "seed_domains"),
                             read_table(spark, folder, "crawl_rules")).write.parquet(index)
    questions = read_table(spark, folder, "questions")
    enrich.enrich(spark.read.parquet(index)).write.parquet(enriched)
    _side_output(spark, rejected_questions(check_questions(questions)), "question-rejects")
    answer.answers_with_sources(spark, questions, spark.read.parquet(enriched)).drop("context").write.parquet(answers)
    return spark.read.parquet(answers)


def refresh_answers(spark: SparkSession, folder: str, enriched: str | None = None, answers: str | None = None) -> DataFrame:
    """Bring the enriched table up to date with all document changes, and answer those questions again whose context changed.

    ``answers`` gets the first answers and then the new ones as a further part.
    """
    crawl_docs, questions = read_table(spark, folder, "crawl_docs"), read_table(spark, folder, "questions")
    enriched, answers = enriched or fresh_dir(spark, "enriched-live"), answers or fresh_dir(spark, "answers-live")
    incremental.start_enriched_table(spark, enrich.enrich(documents.latest_documents(crawl_docs)), enriched)
    commit(spark, answer.answers_with_sources(spark, questions, incremental.read_enriched(spark, enriched), source="id"), answers, "initial")
    before = read_current(spark, answers)

    incremental.upsert_changes(spark, read_table(spark, folder, "doc_changes"), crawl_docs.schema, enriched, fresh_dir(spark, "change-rejects"),
                               "changes", lambda docs, step, first_batch: enrich.enrich(docs))
    after = checkpointed(answer.answers_with_sources(spark, questions, incremental.read_enriched(spark, enriched), source="id"))
    changed = answer.changed_answers(before, after)
    commit(spark, after.join(changed.select("query_id"), "query_id", "left_semi"), answers, "changes")
    return changed
