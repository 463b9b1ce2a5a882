"""Ledger and load reports against DuckDB queries over the same ledger tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import ledger_reports as R
from tidemark.plans.metrics_reports import METRIC_REPORT_DRIFT_SQL, metric_report_drift

CASES = [
    (R.next_batch_id, R.NEXT_BATCH_ID_SQL),
    (R.begin_batch, R.BEGIN_BATCH_SQL),
    (R.finish_batch, R.FINISH_BATCH_SQL),
    (R.last_done_batch, R.LAST_DONE_BATCH_SQL),
    (R.unfinished_batches, R.UNFINISHED_BATCHES_SQL),
    (R.ledger_conflicts, R.LEDGER_CONFLICTS_SQL),
    (R.batch_durations, R.BATCH_DURATIONS_SQL),
    (R.stale_load_files, R.STALE_LOAD_FILES_SQL),
    (R.load_throughput, R.LOAD_THROUGHPUT_SQL),
    (metric_report_drift, METRIC_REPORT_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ledger_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
