"""Comparing a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("shop_info", "user_pay", "user_view", "feed_lines", "pay_docs")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.is_file():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(norm(r[i]) for i in idx)] += 1
    return out


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
    return sum(got.values())
