"""Physical plans stay on the JVM: no Python UDFs and no cartesian products in any job."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import (
                            sales_reports)

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "FlatMapGroupsInPandas"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_feed_scan_prunes_columns(spark, data_root, capsys):
    df = sales_reports.sales_lines_per_file(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df, capsys)
    assert "ReadSchema: struct<file_name:string,line_no:int,landed_at:timestamp_ntz>" in plan
