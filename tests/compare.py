"""Compare a Spark result with rows from DuckDB as bags of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

TABLES = [
    "schema_registry", "catalog_objects", "object_depends", "table_stats", "job_schedules",
    "job_history", "history_inbox", "snapshot_log", "copy_history", "clock_ticks",
    "run_log_lines", "region", "nation", "customer", "supplier", "part", "orders",
    "lineitem", "events", "documents",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def bag(rows, json_columns=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql, json_columns=()):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    idx = [got_cols.index(c) for c in json_columns]
    g, w = bag(got, idx), bag(want, idx)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in result: {only_g}; only expected: {only_w}"
        )
