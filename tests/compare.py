"""Compare a Spark result with a DuckDB run of reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("teams", "hubs", "team_roles", "users", "team_members", "datasets", "dataset_versions",
          "dependencies", "published_versions", "dataset_partitions", "status_reports",
          "lake_listing")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(k), norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(tuple(norm(d[c]) for c in df.columns))
    return out


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    res = []
    for r in rows:
        res.append(tuple(norm(_duck_map(r[i])) for i in idx))
    return res


def _duck_map(v):
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, con, sql):
    got = sorted(spark_rows(df), key=sort_key)
    want = sorted(duck_rows(con, sql, df.columns), key=sort_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
