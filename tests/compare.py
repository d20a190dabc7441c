"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("wp_posts", "wp_postmeta", "wp_usermeta", "wp_parts", "wp_projects", "wp_manufacturers",
          "po_lines", "po_lines_eur", "drawing_files", "price_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, tolerance-friendly form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return canon(v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canon(row[i]) for i in idx) for row in res.fetchall())


def close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def diff(spark_df, con, sql, limit=5):
    """Rows only in Spark and only in DuckDB, after pairing rows equal up to float rounding."""
    cols = spark_df.columns
    a = rows_of_spark(spark_df, cols)
    b = rows_of_duck(con, sql, cols)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    left = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if close(row, other):
                del only_b[i]
                break
        else:
            left.append(row)
    return sum(a.values()), sum(b.values()), left[:limit], only_b[:limit]
