"""Restated revenue against a count of every month's rows, from the same version table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tidemark.functions.dates import feed_date
from tidemark.plans.restatements import merged_spans, revenue_restatements


def test_spans_that_touch_become_one(spark):
    rows = [("a", 1, 2), ("a", 3, 3), ("a", 5, 9), ("a", 6, 7), ("a", 6, 7), (None, 4, 4), (None, 1, 9)]
    got = merged_spans(spark.createDataFrame(rows, "k string, first int, last int"), ["k"]).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 1, 3), ("a", 5, 9), (None, 1, 9)]


def test_feed_dates(spark):
    texts = {"1/31/2024": "2024-01-31", "02/29/2024": "2024-02-29", "2/30/2024": None, "2024-03-05": "2024-03-05",
             "2024-3-5": None, " 1/1/2024": None, "13/1/2024": None, "": None, "2023-02-29": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", feed_date(F.col("t")).cast("string").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts
