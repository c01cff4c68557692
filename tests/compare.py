"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    def k(v):
        tag, val = v
        if val is None:
            return (0, "")
        if tag == "f":
            return (1, round(val, 6) if math.isfinite(val) else str(val))
        return (1, repr(val) if tag in ("l", "d") else val)

    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    ta, va = a
    tb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ta == "f" or tb == "f":
        return math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_)
    if ta == "l" and tb == "l":
        return len(va) == len(vb) and all(_close(x, y, rel, abs_) for x, y in zip(va, vb))
    return va == vb


def duck_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df: DataFrame, cols: list[str], rows: list[tuple], rel=1e-9, abs_=1e-9) -> None:
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (g, w)
