"""The enrichment job, its checks and bulk lines, and outside-model plug-ins."""

import json

import pytest
from quarry.sources import schema as schemas


def test_merge_schema_extra_wins(spark, sf0001):
    merged = {r.field: (json.loads(r.definition), r.origin)
              for r in schemas.merge_schema(spark.read.parquet(f"{sf0001}/index_mappings.parquet")).collect()}
    assert merged["title"] == ({"type": "keyword"}, "extra")
    assert merged["body"][1] == "source" and merged["body_chunks"][1] == "extra"


class Fake:
    """Made-up model for the test: length-based vectors, optional failure."""

    def __init__(self, fail=False):
        self.fail = fail

    def embed(self, texts):
        assert all(t is not None for t in texts)
        if self.fail:
            raise IOError("down")
        return [[float(len(t))] * 4 for t in texts]

    def generate(self, prompt, options):
        return ["a", "b", "c"]
