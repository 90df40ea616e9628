"""Every job with a reference query in DuckDB returns the same rows as that query.

Run over the smallest table folder and over the folder of odd rows (nulls,
repeated rows and keys) when it is present.
"""

import os

import pytest

from compare import difference, duck
from quarry.plans import jobs, reference_sql

# Jobs stated in DuckDB SQL; the constant of the same name in upper case holds the query.
NAMES = """latest_documents scan_page split_sentences word_counts passages nested_chunks passage_counts
oversize_passages blank_bodies host_passage_stats distinct_passages enrich_progress hash_embed title_embedding
passage_embedding passage_index question_embedding vector_dims_check embedding_request_json
decode_embedding_responses valid_questions batch_search title_search filtered_search parent_collapse knn_dense
benchmark_search quality_filtered_search benchmark_recall shred_search_responses blank_filter_unicode
context_assembly prompt_template generation_request_json extractive_answer refresh_hits stream_assembly
conversation_assembly answers_with_questions answer_questions bulk_upsert stale_changes upsert_batch_report
url_rules seed_domain_filter merge_schema validate_enriched enrich_documents enrich_shared_documents
uncrawled_links crawl_reachability hits_as_asked answer_grounding
sql_search hybrid_search""".split()

JSON_COLUMNS = ("request", "line", "definition")


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    return out


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_reference_sql(spark, folder, con, name):
    same_columns, only_spark, only_duck = difference(
        getattr(jobs, name)(spark, folder), con, getattr(reference_sql, name.upper()), 6, JSON_COLUMNS)
    assert same_columns
    assert only_spark == [] and only_duck == []
