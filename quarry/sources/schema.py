"""Schemas of the crawl index and of the enriched target.

The target schema is the source schema followed by the two vector fields.
Index mappings stored as JSON text are read natively: property definitions
are kept as raw JSON strings.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TITLE_EMBEDDING = T.StructField("title_embedding", T.ArrayType(T.DoubleType()))
BODY_CHUNKS = T.StructField("body_chunks", T.ArrayType(T.StructType([
    T.StructField("passage", T.StringType()),
    T.StructField("predicted_value", T.ArrayType(T.DoubleType())),
])))

SCHEMA_ROWS = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("field", T.StringType()), T.StructField("type", T.StringType())])


def enriched_schema(source: T.StructType) -> T.StructType:
    """Source fields (minus any of the same names) followed by the two vector fields."""
    kept = [f for f in source.fields if f.name not in (TITLE_EMBEDDING.name, BODY_CHUNKS.name)]
    return T.StructType(kept + [TITLE_EMBEDDING, BODY_CHUNKS])


def field_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(pos, path, type) in schema order; struct members follow their parent as ``parent.member``."""
    out: list[tuple[int, str, str]] = []

    def walk(st: T.StructType, prefix: str) -> None:
        for f in st.fields:
            out.append((len(out), prefix + f.name, f.dataType.simpleString().lower()))
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, prefix + f.name + ".")

    walk(schema, "")
    return out


def column_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(pos, name, type) of the top-level columns only."""
    return [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(schema.fields)]


def read_schema(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The schema of a table as rows: pos, field path, lower-case SQL type."""
    return spark.createDataFrame(field_rows(table.schema), SCHEMA_ROWS)


def mapping_properties(index_mappings: DataFrame, index_name: str) -> DataFrame:
    """(field, definition) of a full index mapping ``{name: {mappings: {properties}}}``."""
    parsed = F.from_json(F.col("mapping"), "map<string, struct<mappings: struct<properties: map<string, string>>>>")
    return (index_mappings.where(F.col("index_name") == index_name)
            .select(F.explode(parsed).alias("_name", "_m"))
            .select(F.explode("_m.mappings.properties").alias("field", "definition")))


def bare_properties(index_mappings: DataFrame, index_name: str) -> DataFrame:
    """(field, definition) of a row holding bare properties."""
    return (index_mappings.where(F.col("index_name") == index_name)
            .select(F.explode(F.from_json(F.col("mapping"), "map<string, string>")).alias("field", "definition")))


def merge_schema(index_mappings: DataFrame, source: str = "crawl-docs", extras: str = "enrich-extras") -> DataFrame:
    """Every top-level property of the source mapping and the extras; the extra wins a clash."""
    both = (mapping_properties(index_mappings, source).withColumn("origin", F.lit("source"))
            .unionByName(bare_properties(index_mappings, extras).withColumn("origin", F.lit("extra"))))
    best = both.groupBy("field").agg(
        F.max_by(F.struct("definition", "origin"), F.col("origin") == "extra").alias("b"))
    return best.select("field", "b.definition", "b.origin")


def create_enriched_target(spark: SparkSession, source: T.StructType, path: str) -> DataFrame:
    """Create an empty table with the enriched schema at ``path``; fails if it exists.

    ``errorifexists`` makes Spark refuse before writing anything, so an
    existing target is left as it was.  Returns one row per column of the
    created table, read back from what was written.
    """
    spark.createDataFrame([], enriched_schema(source)).write.mode("errorifexists").parquet(path)
    return spark.createDataFrame(column_rows(spark.read.parquet(path).schema), SCHEMA_ROWS)


_MAPPED = {"text": T.StringType(), "keyword": T.StringType(), "date": T.TimestampType(), "integer": T.IntegerType(), "long": T.LongType(),
           "boolean": T.BooleanType(), "float": T.FloatType(), "double": T.DoubleType(), "dense_vector": T.ArrayType(T.DoubleType())}


def mapped_type(definition: dict) -> T.DataType:
    """The column type of a field definition of an index mapping, inner fields included."""
    kind = definition.get("type", "object")
    if kind in ("object", "nested"):
        inner = T.StructType([T.StructField(name, mapped_type(d)) for name, d in definition.get("properties", {}).items()])
        return T.ArrayType(inner) if kind == "nested" else inner
    if kind not in _MAPPED:
        raise ValueError(f"the mapping type {kind} has no column type")
    return _MAPPED[kind]


def fits(declared: T.DataType, column: T.DataType) -> bool:
    """Whether a column can hold a mapped field, which may have one value or a list of them."""
    def same(a: T.DataType, b: T.DataType) -> bool:
        if isinstance(a, T.StructType) and isinstance(b, T.StructType):
            return set(a.names) == set(b.names) and all(fits(f.dataType, b[f.name].dataType) for f in a)
        if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
            return same(a.elementType, b.elementType)
        return a.simpleString() == b.simpleString()

    return same(declared, column) or (isinstance(column, T.ArrayType) and same(declared, column.elementType))


def typed_target(spark: SparkSession, merged: DataFrame, source: T.StructType, path: str) -> DataFrame:
    """Create an empty table at ``path`` whose columns follow the merged mapping (field, definition) and the source table.

    Returns ``field``, ``declared`` (type by the mapping), ``type`` and
    ``clash`` for each column.  A source column keeps its type; where it can't
    hold what the mapping declares, it clashes, and nothing is created.  Fails
    if the target exists.
    """
    declared = {r.field: mapped_type(json.loads(r.definition)) for r in merged.collect()}  # one row per field of the index
    columns = {f.name: f.dataType for f in source.fields}
    names = [*columns, *(name for name in declared if name not in columns)]
    clashes = {name for name in declared if name in columns and not fits(declared[name], columns[name])}
    if not clashes:
        schema = T.StructType([T.StructField(name, columns.get(name, declared.get(name))) for name in names])
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    rows = [(name, declared[name].simpleString() if name in declared else None, columns.get(name, declared.get(name)).simpleString(), name in clashes) for name in names]
    return spark.createDataFrame(rows, "field string, declared string, type string, clash boolean")
