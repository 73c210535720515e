"""Comparing a Spark result with reference SQL run by DuckDB on the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ["order_log", "order_books", "score_requests", "applications", "order_features",
          "text_lines", "adjacency", "graph_nodes", "embedding_lines", "embeddings",
          "customer", "orders", "lineitem", "events"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_df, con, sql, digits=6):
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w), f"row differs:\n spark {g}\n sql   {w}"


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b
