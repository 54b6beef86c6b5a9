"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("user_events", "event_lines", "subscribers", "analysis_specs", "type_weights")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    # Floats are rounded for sorting only; equality is checked with a tolerance.
    def k(v):
        tag, x = v
        if tag == "f":
            return (tag, round(x, 6) if math.isfinite(x) else str(x))
        if tag == "l":
            return (tag, tuple(k(y) for y in x))
        return (tag, repr(x))

    return tuple(k(v) for v in row)


def _close(a, b, rel):
    ta, xa = a
    tb, xb = b
    if ta == "f" or tb == "f":
        if xa is None or xb is None:
            return xa is None and xb is None
        if rel == 0:
            return float(xa) == float(xb)
        return math.isclose(float(xa), float(xb), rel_tol=rel, abs_tol=1e-9)
    if ta == "l" and tb == "l":
        return len(xa) == len(xb) and all(_close(p, q, rel) for p, q in zip(xa, xb))
    return xa == xb


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(p, q, rel) for p, q in zip(a, b)), f"rows differ: {a} vs {b}"
