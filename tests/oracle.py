"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "sales_feed", "landed_files", "spec_batches", "workload_specs", "batch_ledger", "commit_files",
    "file_messages", "job_definitions", "workflow_nodes", "workflow_runs", "job_runs",
    "metric_samples", "orders", "lineitem", "customer", "nation", "region",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, show: int = 5):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).elements())[:show]
        missing = list((want - got).elements())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
