"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["feeds", "entity_dict", "topic_dict", "runs", "posts", "search_pages", "snapshots",
               "manifests", "model_replies", "publish_log"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float, Decimal)):
        return round(float(v), 9)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v[0][0], tuple):
            # DuckDB returns maps as lists of (key, value) pairs in some settings.
            pass
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(_row_value(x)) for x in row))
    return out


def _row_value(x):
    from pyspark.sql import Row
    if isinstance(x, Row):
        return tuple(_row_value(v) for v in x)
    if isinstance(x, list):
        return [_row_value(v) for v in x]
    if isinstance(x, dict):
        return {k: _row_value(v) for k, v in x.items()}
    return x


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols, types = rel.columns, rel.types
    rows = [tuple(_norm(_duck_value(x, t)) for x, t in zip(r, types)) for r in rel.fetchall()]
    return cols, rows


def _duck_value(x, kind):
    """A DuckDB value as Spark's Python form: maps as dicts, structs as tuples."""
    if x is None:
        return None
    if kind.id == "map":
        value_kind = dict(kind.children)["value"]
        if set(x.keys()) == {"key", "value"} and isinstance(x["key"], list):
            x = dict(zip(x["key"], x["value"]))
        return {k: _duck_value(v, value_kind) for k, v in x.items()}
    if kind.id == "struct":
        return tuple(_duck_value(x[name], child) for name, child in kind.children)
    if kind.id == "list":
        child = kind.children[0][1]
        return [_duck_value(v, child) for v in x]
    return x


def assert_same(df, folder: str, sql: str, max_show: int = 5) -> None:
    """The Spark result and the statement give the same multiset of rows and columns."""
    con = duck(folder)
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    key = repr
    g, e = sorted(got, key=key), sorted(expected, key=key)
    if g != e:
        gs, es = set(map(repr, g)), set(map(repr, e))
        only_g = [r for r in g if repr(r) not in es][:max_show]
        only_e = [r for r in e if repr(r) not in gs][:max_show]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected\nonly in Spark: {only_g}\nonly expected: {only_e}")
