"""Multiset comparison of Spark results with DuckDB check statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["arrivals", "label_files", "city_demographics", "airport_codes"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, root: str, sql: str, label: str = "") -> None:
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = spark_df.collect()
    g, e = normalise(got), normalise(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
