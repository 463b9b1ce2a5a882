"""Late, repeated and malformed input: nothing is lost without an error."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import is_valid_mdy
from tidemark.plans import ledger_reports


def _parts(spark, path, frames):
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(path)


def test_date_followed_by_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("5/28/2010",), ("5/28/2010\n",)], "d string").select(is_valid_mdy(F.col("d"))).collect()
    assert [r[0] for r in rows] == [True, False]


def test_begin_batch_appends(spark, sf_small, tmp_path):
    ledger = f"{tmp_path}/ledger"
    first = {r.tablename: r.batch_id for r in ledger_reports.begin_batch(spark, sf_small, ledger=ledger).collect()}
    files = {p.name: p.stat().st_mtime for p in (tmp_path / "ledger").glob("*.parquet")}
    second = {r.tablename: r.batch_id for r in ledger_reports.begin_batch(spark, sf_small, ledger=ledger).collect()}
    assert second == {table: number + 1 for table, number in first.items()}
    assert files.items() <= {p.name: p.stat().st_mtime for p in (tmp_path / "ledger").glob("*.parquet")}.items()
