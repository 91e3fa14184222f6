"""Run reference SQL in DuckDB and compare row multisets with Spark output."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else "nan")
    if isinstance(v, float):
        return ("dec", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(canon(x) for x in v))
    return v


def spark_multiset(df):
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_multiset(folder: str, sql: str, columns: list[str]):
    cols, rows = duck_rows(folder, sql)
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def diff(a: Counter, b: Counter, n: int = 5):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return only_a, only_b
