"""Analytics over benchmark runs: anomalous runs and an execution-time model.

Both work on one row per measured job run, built with joins and grouped
aggregations; the model is fitted with Spark ML, so training data never
leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics as M
from tidemark.plans.metrics_reports import _enriched
from tidemark.sources.tables import read_table

# Robust z-score above which a run deviates (Iglewicz and Hoaglin's cut-off).
ANOMALY_Z = 3.5
MIN_PEERS = 3
_MAD_SCALE = 0.6745
# Standard deviations per mean absolute deviation of normal values.
_MEAN_AD_SCALE = 1.2533


def job_format(job_name: Column) -> Column:
    return (F.when(job_name.contains("csv"), "csv").when(job_name.contains("json"), "json")
            .when(job_name.contains("parquet"), "parquet").otherwise("other"))


def run_sizes(runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Each registered job run with the workload size of the workflow run that registered it."""
    registered = runs.dropDuplicates(["workflow_run_id"]).select(
        "workflow_run_id", F.explode("properties").alias("_key", "job_run_id"),
        F.try_element_at("properties", F.lit("TestRows")).alias("_rows"))
    return (
        job_runs.dropDuplicates(["job_run_id"])
        .join(registered, "job_run_id")
        .filter(F.col("_key") == F.col("job_name"))
        .select("workflow_run_id", "job_run_id", "job_name", "execution_time",
                F.when(F.trim("_rows").rlike("^[0-9]+$"), F.trim("_rows").cast("int")).alias("number_of_rows"))
    )


def run_metric_values(samples: DataFrame) -> DataFrame:
    """One value per job run and driver metric: the last value of counters, the mean of gauges."""
    kinds = {name: kind for name, kind, *_ in M.DRIVER_METRICS}
    driver = samples.filter((F.col("namespace") == M.NAMESPACE) & F.col("job_run_id").isNotNull()
                            & F.col("metric_name").isin(*kinds))
    is_count = F.col("metric_type") == "count"
    return driver.groupBy("job_run_id", "metric_name").agg(
        F.when(F.first(is_count), F.max_by("value", "ts")).otherwise(F.avg("value")).alias("value"))


def detect_anomalous_runs(spark: SparkSession, data_dir: str, z_limit: float = ANOMALY_Z,
                          min_peers: int = MIN_PEERS) -> DataFrame:
    """Job runs whose metrics deviate from runs of the same job and workload size.

    For each measure (execution time and the six driver metrics) a run is
    compared with its peers by a robust z-score: distance from the peers'
    median in units of their median absolute deviation.  Medians are
    approximate percentiles, which merge across partitions, so a job with
    very many runs never lands in one task.  Peer groups with fewer than
    ``min_peers`` runs are not judged.
    """
    sizes = run_sizes(read_table(spark, data_dir, "workflow_runs"), read_table(spark, data_dir, "job_runs"))
    values = run_metric_values(read_table(spark, data_dir, "metric_samples"))
    measures = (
        sizes.select("job_run_id", F.lit(M.EXECUTION_TIME_METRIC).alias("metric_name"),
                     F.col("execution_time").cast("double").alias("value"))
        .unionByName(values)
        .join(sizes.select("workflow_run_id", "job_run_id", "job_name", "number_of_rows"), "job_run_id")
    )
    group = ["job_name", "number_of_rows", "metric_name"]
    medians = measures.groupBy(*group).agg(
        F.count(F.lit(1)).alias("peer_runs"),
        F.percentile_approx("value", 0.5, 10000).alias("peer_median"))
    spread = measures.join(medians, group, "left").groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("value") - F.col("peer_median")), 0.5, 10000).alias("peer_mad"),
        F.avg(F.abs(F.col("value") - F.col("peer_median"))).alias("peer_mean_ad"))
    # Where over half of the peers agree exactly, the mean deviation measures the spread.
    scale = F.when(F.col("peer_mad") > 0, F.col("peer_mad") / _MAD_SCALE).otherwise(_MEAN_AD_SCALE * F.col("peer_mean_ad"))
    scored = (
        measures.join(medians, group, "left").join(spread, group, "left")
        .withColumn("robust_z", F.when(
            (F.col("peer_runs") >= min_peers) & (scale > 0),
            (F.col("value") - F.col("peer_median")) / scale))
    )
    flagged = F.coalesce(F.abs(F.col("robust_z")) > z_limit, F.lit(False))
    return scored.groupBy("workflow_run_id", "job_run_id", "job_name", "number_of_rows").agg(
        F.count(F.when(F.col("robust_z").isNotNull(), 1)).alias("measures_judged"),
        F.count(F.when(flagged, 1)).alias("deviating_measures"),
        F.max_by(F.col("metric_name"), F.abs(F.col("robust_z"))).alias("worst_measure"),
        F.max(F.abs(F.col("robust_z"))).alias("worst_abs_z"),
    ).withColumn("anomalous", F.col("deviating_measures") > 0)


# ---------------------------------------------------------------- model

CATEGORICAL = ["format", "job_language", "runtime_version", "worker_type"]
NUMERIC = ["log_rows", "number_of_columns", "workers", "workers_known"]


def execution_time_features(enriched: DataFrame) -> DataFrame:
    """Model inputs per measured job run with a known execution time."""
    return enriched.filter(F.col("execution_time").isNotNull()).select(
        "workflow_run_id", "job_run_id", "job_name", "job_language", "runtime_version",
        F.coalesce("worker_type", F.lit("unknown")).alias("worker_type"),
        "number_of_workers", "number_of_rows", "number_of_columns", "execution_time",
        job_format(F.col("job_name")).alias("format"),
        F.log1p(F.coalesce(F.col("number_of_rows"), F.lit(0)).cast("double")).alias("log_rows"),
        F.coalesce(F.col("number_of_workers"), F.lit(0)).cast("double").alias("workers"),
        F.col("number_of_workers").isNotNull().cast("double").alias("workers_known"),
        # A stable pseudo-random fifth of runs is held out for evaluation.
        F.when(F.pmod(F.xxhash64("job_run_id"), F.lit(5)) == 0, "test").otherwise("train").alias("split"),
    ).withColumn("number_of_columns", F.coalesce(F.col("number_of_columns"), F.lit(0)).cast("double"))


def execution_time_pipeline(reg_param: float = 0.1) -> Pipeline:
    """One-hot categories plus numeric inputs, ridge regression on log(1 + seconds)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features",
                                handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="log_seconds", predictionCol="log_prediction",
                             regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_and_predict(features: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit on the training split; predict every row (training and held-out)."""
    labelled = features.withColumn("log_seconds", F.log1p(F.col("execution_time").cast("double")))
    model = execution_time_pipeline(reg_param).fit(labelled.filter(F.col("split") == "train"))
    return model.transform(labelled).withColumn(
        "predicted_execution_time", F.expm1(F.col("log_prediction")))


def predict_execution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted execution time of each measured job run from its workload and job settings."""
    predicted = fit_and_predict(execution_time_features(_enriched(spark, data_dir)))
    return predicted.select(
        "workflow_run_id", "job_run_id", "job_name", "format", "job_language", "runtime_version",
        "worker_type", "number_of_workers", "number_of_rows", "number_of_columns", "execution_time",
        F.col("predicted_execution_time").cast("double"), "split")
