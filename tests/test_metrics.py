"""Metric reports against DuckDB queries over the same tables."""

from __future__ import annotations

import glob
import math
import os

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import metrics_reports as R

CASES = [
    (R.workflow_jobs, R.WORKFLOW_JOBS_SQL),
    (R.enrich_job_runs, R.ENRICH_JOB_RUNS_SQL),
    (R.metric_buckets, R.METRIC_BUCKETS_SQL),
    (R.metrics_history_load, R.METRICS_HISTORY_LOAD_SQL),
    (R.metrics_wide_report, R.METRICS_WIDE_REPORT_SQL),
    (R.format_language_comparison, R.FORMAT_LANGUAGE_COMPARISON_SQL),
    (R.runs_without_metrics, R.RUNS_WITHOUT_METRICS_SQL),
    (R.late_metric_samples, R.LATE_METRIC_SAMPLES_SQL),
    (R.workflow_run_summary, R.WORKFLOW_RUN_SUMMARY_SQL),
    (R.metric_series_gaps, R.METRIC_SERIES_GAPS_SQL),
    (R.counter_total, R.COUNTER_TOTAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runtime_percentiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    runs = con.execute("SELECT DISTINCT job_run_id, job_name, execution_time FROM job_runs").fetchall()
    for r in R.job_runtime_percentiles(spark, data_dir).collect():
        vals = [e for _, j, e in runs if j == r.job_name]
        assert r.runs == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_seconds) and _rank_ok(vals, 0.95, r.p95_seconds)


def test_metric_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duck(data_dir)
    rows = con.execute("SELECT job_name, metric_name, value FROM metric_samples "
                       "WHERE namespace = 'EtlRuntime'").fetchall()
    groups: dict = {}
    for j, m, v in rows:
        groups.setdefault((j, m), []).append(v)
    for r in R.approx_metric_quantiles(spark, data_dir).collect():
        vals = groups[(r.job_name, r.metric_name)]
        assert r.samples == len(vals)
        for q, got in [(0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            assert _rank_ok(vals, q, got)


def test_wide_report_lies_under_its_days(spark, sf_mid, tmp_path):
    for _ in range(2):
        R.metrics_wide_report(spark, sf_mid, f"{tmp_path}/out")
    rows = R.metrics_wide_report(spark, sf_mid, f"{tmp_path}/other").collect()
    days = {"/".join(r.execution_timestamp.split("-")[2::-1]) for r in rows}
    found = {os.path.relpath(p, f"{tmp_path}/out") for p in glob.glob(f"{tmp_path}/out/*/*/*")}
    assert found == days and len(os.listdir(f"{tmp_path}/out/{min(days)}")) == 2
