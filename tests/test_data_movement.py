"""Jobs move, hold and send no more than their work needs.  All rows here are made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions.sales import SALES_FIELDS
from tidemark.plans import sales_files, sales_reports


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [(f"{n // 2}.csv", n, dt.datetime(2024, 1, 1 + n // 2), "Peru", 1 + n % 3) for n in range(8)]
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in SALES_FIELDS if name not in ("Country", "Order_ID")]
    spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp_ntz, Country string, Order_ID long").select(
        "*", *missing).coalesce(1).write.parquet(f"{folder}/sales_feed.parquet")
    return folder


def plan(spark, query) -> str:
    """The plan Spark makes before it has seen any rows."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            query().explain("formatted")
        return shown.getvalue()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_orders_are_sketched_per_day_not_per_line(spark, feed):
    shown = plan(spark, lambda: sales_reports.approx_distinct_orders_per_day(spark, feed))
    for keys, functions in re.findall(r"Keys \[\d+\]: \[(.*)\]\nFunctions \[\d+\]: \[(.*)\]", shown):
        assert "approx_count_distinct" not in functions or "line_no" not in keys
    got = sales_reports.approx_distinct_orders_per_day(spark, feed).orderBy("landed_date").collect()
    assert [(r.landed_date.day, r.lines, r.orders) for r in got] == [(1, 2, 2), (2, 2, 2), (3, 2, 2), (4, 2, 2)]


def test_csv_copies_are_cut_into_files(spark, feed, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_files, "RECORDS_PER_FILE", 3, raising=False)
    assert sales_files.copy_sales_to_files(spark, feed, out=f"{tmp_path}/out").count() == 8
    assert len(glob.glob(f"{tmp_path}/out/*.csv")) == 3


def landed_lines(spark, folder, parts):
    names = [(name, kind) for name, kind in SALES_FIELDS if name != "Order_ID"]
    landed = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("landed_at")
    spark.range(0, 4000, 1, parts).select(
        F.lit("a.csv").alias("file_name"), F.col("id").cast("int").alias("line_no"), landed, F.col("id").alias("Order_ID"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in names]).write.parquet(f"{folder}/sales_feed.parquet")


@pytest.mark.parametrize("parts, numpart", [(2, 5), (16, 3)])
def test_output_files_keep_landed_lines_together(spark, tmp_path, parts, numpart):
    landed_lines(spark, tmp_path, parts)
    back = sales_files.repartition_output(spark, str(tmp_path), numpart, f"{tmp_path}/out")
    files = glob.glob(f"{tmp_path}/out/*.parquet")
    lines = [[r.line_no for r in spark.read.parquet(f).select("line_no").collect()] for f in files]
    assert len(lines) == numpart and sorted(sum(lines, [])) == list(range(4000)) and back.count() == 4000
    assert all(sum(a > b for a, b in zip(n, n[1:])) < parts for n in lines)
    if parts > numpart:  # whole stored parts
        assert all(len({m // 250 for m in n}) * 250 == len(n) for n in lines)
