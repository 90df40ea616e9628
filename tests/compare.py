"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _json_norm(v, digits: int):
    if v is None:
        return None

    def walk(x):
        if isinstance(x, float):
            return round(x, digits) + 0.0
        if isinstance(x, dict):
            return tuple(sorted((k, walk(y)) for k, y in x.items() if y is not None))
        if isinstance(x, list):
            return tuple(walk(y) for y in x)
        return x

    return walk(json.loads(v))


def rows_of_spark(df, digits: int = 6, json_columns: tuple[str, ...] = ()):
    names = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_json_norm(r[i], digits) if names[i] in json_columns else _norm(r[i], digits)
                         for i in range(len(names))))
    return names, out


def rows_of_duck(con, sql: str, digits: int = 6, json_columns: tuple[str, ...] = ()):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(_json_norm(r[i], digits) if names[i] in json_columns else _norm(r[i], digits)
                         for i in range(len(names))))
    return names, out


def difference(df, con, sql: str, digits: int = 6, json_columns: tuple[str, ...] = ()):
    """(column names equal, rows only in Spark, rows only in DuckDB) as multisets."""
    sn, srows = rows_of_spark(df, digits, json_columns)
    dn, drows = rows_of_duck(con, sql, digits, json_columns)
    a, b = Counter(srows), Counter(drows)
    return list(sn) == list(dn), list((a - b).elements()), list((b - a).elements())
