"""Job metrics: which jobs a workflow measures, their runs, and bucketed metric samples.

The inputs are table forms of a scheduler's catalogue and a metrics service's
samples: ``workflow_nodes``, ``job_definitions``, ``workflow_runs`` (with a
``properties`` map holding the workload size and, per job that registered,
its run id), ``job_runs`` and ``metric_samples``.  Every report is a join and
an aggregation over those tables; the per-job, per-metric service calls of a
driver loop become one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jobs of a workflow that are not measured: the data generator, the metrics
# collector itself and ad hoc probes.
EXCLUDED_JOBS = ["metrics_collector_job", "synthetic_data_job", "adhoc_perf_probe"]

NAMESPACE = "EtlRuntime"

# The six driver metrics: full name, metric type, statistic in the long
# report, column and statistic in the wide report.
DRIVER_METRICS = [
    ("etl.driver.aggregate.elapsedTime", "count", "avg", "Elapsed_time", "avg"),
    ("etl.driver.aggregate.bytesRead", "count", "sum", "bytesRead", "avg"),
    ("etl.driver.aggregate.recordsRead", "count", "sum", "recordsRead", "sum"),
    ("etl.driver.system.cpuSystemLoad", "gauge", "avg", "cpuSystemLoad", "avg"),
    ("etl.driver.jvm.heap.usage", "gauge", "avg", "heap_usage", "avg"),
    ("etl.driver.BlockManager.disk.diskSpaceUsed_MB", "gauge", "avg", "diskSpaceUsed_MB", "avg"),
]
EXECUTION_TIME_METRIC = "job_execution_time"
MISSING = -1.0
LOOKBACK_SECONDS = 10800
PERIOD_SECONDS = 300

RUN_COLUMNS = ["workflow_run_id", "workflow_name", "job_run_id", "job_name", "job_language", "source",
               "target", "runtime_version", "worker_type", "number_of_workers", "number_of_rows",
               "number_of_columns"]


def workflow_jobs(nodes: DataFrame, exclude: list[str] = EXCLUDED_JOBS) -> DataFrame:
    """Each workflow's measured jobs: JOB nodes that are not excluded."""
    return (
        nodes.filter((F.col("node_type") == "JOB") & ~F.col("name").isin(*exclude))
        .select("workflow_name", F.col("name").alias("job_name"))
        .distinct()
    )


def _whole_number(text: Column) -> Column:
    return F.when(F.trim(text).rlike(r"^[0-9]+$"), F.trim(text).try_cast("int"))


def enrich_job_runs(nodes: DataFrame, definitions: DataFrame, runs: DataFrame,
                    job_runs: DataFrame, exclude: list[str] = EXCLUDED_JOBS) -> DataFrame:
    """Every measured job of every workflow run with its run id, settings and workload size."""
    jobs = workflow_jobs(nodes, exclude)
    props = F.col("properties")
    per_run = runs.dropDuplicates(["workflow_run_id"]).join(jobs, "workflow_name")
    defs = definitions.select(
        "job_name",
        F.coalesce(F.try_element_at("default_arguments", F.lit("--job-language")), F.lit("python"))
        .alias("_language"),
        "runtime_version", "worker_type", "number_of_workers",
    )
    durations = job_runs.dropDuplicates(["job_run_id"]).select(
        "job_run_id", "execution_time", "started_on")
    return (
        per_run.select(
            "workflow_run_id", "workflow_name", "job_name", "collected_at",
            F.try_element_at(props, F.col("job_name")).alias("job_run_id"),
            _whole_number(F.try_element_at(props, F.lit("TestRows"))).alias("number_of_rows"),
            _whole_number(F.try_element_at(props, F.lit("TestColumns"))).alias("number_of_columns"),
            F.try_element_at(props, F.lit("TestSource")).alias("source"),
            F.try_element_at(props, F.lit("TestTarget")).alias("target"),
        )
        .join(defs, "job_name", "left")
        .join(durations, "job_run_id", "left")
        .select(
            "workflow_run_id", "workflow_name", "job_run_id", "job_name",
            F.coalesce(F.col("_language"), F.lit("python")).alias("job_language"),
            "source", "target", "runtime_version", "worker_type",
            F.col("number_of_workers").cast("int"), "number_of_rows", "number_of_columns",
            "execution_time", "started_on", "collected_at",
        )
    )


def metric_spec(spark) -> DataFrame:
    """The six driver metrics as a tiny table (fixed size, safe to broadcast)."""
    return spark.createDataFrame(
        DRIVER_METRICS, "metric_name string, metric_type string, long_stat string, wide_column string, "
                        "wide_stat string")


def metric_buckets(enriched: DataFrame, samples: DataFrame,
                   lookback_seconds: int = LOOKBACK_SECONDS,
                   period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per run, job and driver metric: every non-empty bucket of the lookback before collection.

    Buckets of ``period_seconds`` are anchored at the window start
    ``collected_at - lookback_seconds``; the window excludes ``collected_at``.
    """
    spec = F.broadcast(metric_spec(samples.sparkSession).select("metric_name", "metric_type"))
    runs = enriched.filter(F.col("job_run_id").isNotNull()).select(
        "workflow_run_id", "job_name", "job_run_id",
        F.timestamp_add("SECOND", F.lit(-lookback_seconds), F.col("collected_at")).alias("_start"),
        F.col("collected_at").alias("_end"),
    )
    matched = (
        samples.filter(F.col("namespace") == NAMESPACE)
        .join(spec, ["metric_name", "metric_type"], "left_semi")
        .join(runs, ["job_run_id", "job_name"])
        .filter((F.col("ts") >= F.col("_start")) & (F.col("ts") < F.col("_end")))
    )
    offset = F.floor(F.expr("timestampdiff(MICROSECOND, _start, ts)") / (period_seconds * 1_000_000))
    bucket = F.timestamp_add("SECOND", (offset * period_seconds).cast("int"), F.col("_start"))
    return matched.groupBy("workflow_run_id", "job_name", "metric_name", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("avg_value"),
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
    )


def first_bucket_values(buckets: DataFrame) -> DataFrame:
    """Per run, job and metric: the statistics of the earliest non-empty bucket."""
    return buckets.groupBy("workflow_run_id", "job_name", "metric_name").agg(
        F.min_by(F.struct("avg_value", "sum_value", "max_value"), "bucket_start").alias("first"))


def _statistic(stat_col: str) -> Column:
    return (F.when(F.col(stat_col) == "avg", F.col("first.avg_value"))
            .when(F.col(stat_col) == "sum", F.col("first.sum_value"))
            .otherwise(F.col("first.max_value")))


def long_report(enriched: DataFrame, samples: DataFrame) -> DataFrame:
    """Seven rows per run and job: the six driver metrics and the job's execution time.

    A metric without samples in the window, or a job without a run, reports -1.0.
    """
    firsts = first_bucket_values(metric_buckets(enriched, samples))
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric_name"), F.lit(stat).alias("long_stat"))
        for name, _, stat, _, _ in DRIVER_METRICS
    ])).alias("m")
    metrics = (
        enriched.select("*", per_metric).select("*", "m.metric_name", "m.long_stat").drop("m")
        .join(firsts, ["workflow_run_id", "job_name", "metric_name"], "left")
        .withColumn("metric_value", F.coalesce(_statistic("long_stat"), F.lit(MISSING)))
    )
    runtime = enriched.withColumn("metric_name", F.lit(EXECUTION_TIME_METRIC)).withColumn(
        "metric_value", F.coalesce(F.col("execution_time").cast("double"), F.lit(MISSING)))
    cols = ["workflow_run_id", "workflow_name", "job_run_id", "job_name", "job_language", "source", "target",
            "runtime_version", "number_of_workers", "worker_type", "number_of_rows", "number_of_columns",
            "metric_name",
            F.date_format("collected_at", "yyyy-MM-dd-HH-mm-ss").alias("execution_timestamp"),
            F.col("metric_value").cast("double").alias("metric_value")]
    return metrics.select(*cols).unionByName(runtime.select(*cols))


# What tells one series of reported values from another, across workflows.
SERIES = ["job_name", "metric_name", "number_of_rows", "number_of_columns", "source", "target"]


def report_drift(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Each measured value of the long report beside that of the run before it in its series.

    Runs follow each other by ``collected_at``, then id.  Placeholders are left
    out first, so a run without a measurement does not break a series.
    """
    times = runs.groupBy("workflow_run_id").agg(F.first("collected_at").alias("collected_at"))
    in_time = Window.partitionBy(*SERIES).orderBy("collected_at", "workflow_run_id")
    value, before = F.col("metric_value"), F.col("previous_value")
    return (
        report.filter(value != MISSING).join(times, "workflow_run_id")
        .withColumn("previous_run_id", F.lag("workflow_run_id").over(in_time))
        .withColumn("previous_value", F.lag("metric_value").over(in_time))
        .filter(F.col("previous_run_id").isNotNull())
        .select("workflow_run_id", *SERIES, "collected_at", "previous_run_id", "previous_value", "metric_value",
                F.round(value - before, 6).alias("change"), F.when(before != 0, value / before).alias("ratio"))
    )


def wide_report(enriched: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per run and job with one column per driver metric (no execution time)."""
    spec = metric_spec(enriched.sparkSession)
    firsts = first_bucket_values(metric_buckets(enriched, samples)).join(
        F.broadcast(spec), "metric_name").withColumn("_value", _statistic("wide_stat"))
    columns = [m[3] for m in DRIVER_METRICS]
    pivoted = firsts.groupBy("workflow_run_id", "job_name").pivot("wide_column", columns).agg(
        F.first("_value"))
    return enriched.join(pivoted, ["workflow_run_id", "job_name"], "left").select(
        *RUN_COLUMNS,
        *[F.coalesce(F.col(c), F.lit(MISSING)).cast("double").alias(c) for c in columns],
        F.date_format("collected_at", "yyyy-MM-dd-HH-mm-ss").alias("execution_timestamp"),
        "collected_at",
    )
