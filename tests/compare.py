"""Row-multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ("disk_smart_log", "fault_tags", "disk_first_seen", "disk_scores", "holidays", "ensemble_manifest")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return _rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, close=1e-6):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                # values are rounded to 6 places, so allow one unit there plus a relative error
                assert abs(a - b) <= 1.01e-6 + close * abs(b), (g, w)
            else:
                assert a == b, (g, w)
