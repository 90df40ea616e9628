"""Index schemas as rows, and the refusal to overwrite a table."""

import pytest

from quarry.session import fresh_dir
from quarry.sources import schema


def test_read_schema_lists_nested_fields(spark):
    table = spark.createDataFrame([], "id string, links array<string>, fetch struct<status: int, size: struct<bytes: bigint>>")
    rows = [tuple(r) for r in schema.read_schema(spark, table).collect()]
    assert [r[:3] for r in rows] == [
        (0, "id", "string"), (1, "links", "array<string>"), (2, "fetch", "struct<status:int,size:struct<bytes:bigint>>"),
        (3, "fetch.status", "int"), (4, "fetch.size", "struct<bytes:bigint>"), (5, "fetch.size.bytes", "bigint")]


def test_target_is_created_once(spark):
    source, path = spark.createDataFrame([], "id string, title string").schema, fresh_dir(spark, "t-target")
    rows = schema.create_enriched_target(spark, source, path).collect()
    assert [(r[0], r[1]) for r in rows] == [(0, "id"), (1, "title"), (2, "title_embedding"), (3, "body_chunks")]
    spark.createDataFrame([("a", "t", None, None)], spark.read.parquet(path).schema).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="already exists"):
        schema.create_enriched_target(spark, source, path)
    assert spark.read.parquet(path).count() == 1


def test_target_types_come_from_the_mapping(spark, tmp_path):
    """The mappings and tables are made up for the test."""
    merged = spark.createDataFrame([
        ("id", '{"type": "keyword"}'), ("at", '{"type": "date"}'), ("tags", '{"type": "keyword"}'),
        ("fetch", '{"properties": {"status": {"type": "integer"}, "sizes": {"type": "long"}}}'),
        ("parts", '{"type": "nested", "properties": {"text": {"type": "text"}, "vector": {"type": "dense_vector", "dims": 3}}}')], "field string, definition string")
    source = "id string, tags array<string>, fetch struct<sizes: array<bigint>, status: int>, own double"
    rows = schema.typed_target(spark, merged, spark.createDataFrame([], source).schema, f"{tmp_path}/target").collect()
    assert {tuple(r) for r in rows} == {
        ("id", "string", "string", False), ("tags", "string", "array<string>", False), ("own", None, "double", False),
        ("fetch", "struct<status:int,sizes:bigint>", "struct<sizes:array<bigint>,status:int>", False), ("at", "timestamp", "timestamp", False),
        ("parts", "array<struct<text:string,vector:array<double>>>", "array<struct<text:string,vector:array<double>>>", False)}
    assert {(f.name, f.dataType.simpleString()) for f in spark.read.parquet(f"{tmp_path}/target").schema} == {(r.field, r.type) for r in rows}
    with pytest.raises(Exception, match="already exists"):
        schema.typed_target(spark, merged, spark.createDataFrame([], source).schema, f"{tmp_path}/target")

    wrong = spark.createDataFrame([], "id bigint, at array<array<timestamp>>, fetch struct<status: int>, parts array<struct<text: string, vector: array<double>>>").schema
    rows = schema.typed_target(spark, merged, wrong, f"{tmp_path}/none").collect()
    assert {r.field for r in rows if r.clash} == {"id", "at", "fetch"} and not (tmp_path / "none").exists()
    with pytest.raises(ValueError, match="geo_point"):
        schema.mapped_type({"type": "geo_point"})
