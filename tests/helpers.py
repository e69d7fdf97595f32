"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = [
    "feed_lines", "person_master", "run_events", "order_files", "api_requests",
    "prospect_pool", "log_envelopes", "product_changes", "receipt_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(con, sql, cols=None):
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    if cols:
        idx = [names.index(c) for c in cols]
        return [tuple(norm(r[i]) for i in idx) for r in out]
    return [tuple(norm(x) for x in r) for r in out]


def assert_same_rows(df, con, sql, cols=None):
    cols = cols or df.columns
    got = Counter(spark_rows(df, cols))
    want = Counter(sql_rows(con, sql, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def parsed(text):
    return None if text is None else json.loads(text)
