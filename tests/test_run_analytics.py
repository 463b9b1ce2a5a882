"""Anomalous-run flags on rows built here, and held-out accuracy of the execution-time model."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tidemark.plans import run_analytics as RA


def _write_tables(spark, folder, runs):
    """Made-up benchmark runs: (job_run_id, job_name, rows, execution_time, elapsed values)."""
    t0 = dt.datetime(2024, 3, 1)
    wf_runs, job_runs, samples = [], [], []
    for i, (run_id, job, rows, seconds, elapsed) in enumerate(runs):
        wf_runs.append(("wf", f"wr{i}", {"TestRows": str(rows), job: run_id}, t0))
        job_runs.append((run_id, job, t0, seconds))
        for k, v in enumerate(elapsed):
            samples.append(("EtlRuntime", "etl.driver.aggregate.elapsedTime", "count", job, run_id,
                            {"Type": "count"}, t0 + dt.timedelta(seconds=30 * k), float(v)))
    spark.createDataFrame(wf_runs, "workflow_name string, workflow_run_id string, "
                                   "properties map<string,string>, collected_at timestamp_ntz") \
        .write.parquet(f"{folder}/workflow_runs.parquet")
    spark.createDataFrame(job_runs, "job_run_id string, job_name string, started_on timestamp_ntz, "
                                    "execution_time bigint").write.parquet(f"{folder}/job_runs.parquet")
    spark.createDataFrame(samples, "namespace string, metric_name string, metric_type string, job_name string, "
                                   "job_run_id string, dimensions map<string,string>, ts timestamp_ntz, "
                                   "value double").write.parquet(f"{folder}/metric_samples.parquet")


def test_detects_the_deviating_run(spark, tmp_path):
    runs = [(f"r{i}", "csv_load", 5000, s, [0, 100 + i]) for i, s in enumerate([60, 62, 61, 59, 63, 60])]
    runs.append(("slow", "csv_load", 5000, 600, [0, 104]))
    runs.append(("big", "csv_load", 50000, 900, [0, 900]))  # a different size: no peers, not judged
    _write_tables(spark, str(tmp_path), runs)
    got = {r.job_run_id: r for r in RA.detect_anomalous_runs(spark, str(tmp_path)).collect()}
    assert got["slow"].anomalous and got["slow"].worst_measure == "job_execution_time"
    assert not any(got[f"r{i}"].anomalous for i in range(6))
    assert got["big"].measures_judged == 0 and not got["big"].anomalous


def test_model_recovers_a_known_relationship(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        n = rng.choice([5000, 50000, 1000000, 5000000])
        fmt = rng.choice(["csv", "json", "parquet"])
        workers = rng.choice([2, 3, 5, 10])
        base = {"csv": 1.0, "json": 1.4, "parquet": 0.7}[fmt]
        seconds = base * (n ** 0.5) / workers * math.exp(rng.gauss(0, 0.05))
        rows.append((f"wr{i}", f"jr{i}", f"{fmt}_to_files_py", "python", "2.0", "std", workers, n, 6,
                     int(seconds) + 1))
    df = spark.createDataFrame(rows, "workflow_run_id string, job_run_id string, job_name string, "
                                     "job_language string, runtime_version string, worker_type string, "
                                     "number_of_workers int, number_of_rows int, number_of_columns int, "
                                     "execution_time bigint")
    features = RA.execution_time_features(df)
    # log(seconds) is linear in log(rows), format and log(workers): give the model log(workers).
    features = features.withColumn("workers", F.log(F.col("workers")))
    predicted = RA.fit_and_predict(features, reg_param=0.0).filter("split = 'test'")
    stats = predicted.select(
        F.avg((F.col("log_seconds") - F.col("log_prediction")) ** 2).alias("mse"),
        F.variance("log_seconds").alias("var")).first()
    assert predicted.count() > 60
    assert 1 - stats.mse / stats.var > 0.95


def test_predictions_for_every_measured_run(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = RA.predict_execution_time(spark, data_dir)
    assert got.count() > 0
    assert got.filter(F.col("predicted_execution_time").isNull() | (F.col("predicted_execution_time") < 0)).count() == 0
    assert set(r.split for r in got.select("split").distinct().collect()) <= {"train", "test"}
