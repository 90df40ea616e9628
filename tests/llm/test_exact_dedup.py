from collections import defaultdict
import hashlib
import re

from made_up import documents, empty, table
from pyspark.sql import functions as F
import pytest

from quarry.llm.exact_dedup import exact_duplicates, sha256


def weak(text):
    """A digest of four values, so that most texts collide."""
    return F.pmod(F.xxhash64(text), F.lit(4)).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, weak])
def test_groups_equal_texts(spark, digest):
    rows = documents()
    rows += [(7, " a  b ", "a"), (3, "\ta\nb\r", "a"), (3, "\ta\nb\r", "a")]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = sorted((i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids)
    found = exact_duplicates(table(spark, rows), salts=3, digest=digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected
    if digest is sha256:
        assert {bytes(r.digest) for r in found} == {hashlib.sha256(t.encode()).digest() for t in groups}


def test_missing_ids_and_empty_table(spark):
    found = exact_duplicates(spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found.collect()) == [(0, 0, 1, True), (0, 5, 2, False), (5, 5, 2, True)]
    assert exact_duplicates(empty(spark)).count() == 0
