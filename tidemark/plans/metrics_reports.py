"""Load-benchmark reports: measured jobs, their runs and metrics, and comparisons across workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import metrics as M
from tidemark.sources.tables import read_table
from tidemark.workspace import new_folder


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["workflow_nodes", "job_definitions", "workflow_runs", "job_runs", "metric_samples"]
    return {n: read_table(spark, data_dir, n) for n in names}


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return M.enrich_job_runs(t["workflow_nodes"], t["job_definitions"], t["workflow_runs"], t["job_runs"])


def workflow_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workflow's measured jobs."""
    return M.workflow_jobs(read_table(spark, data_dir, "workflow_nodes"))


WORKFLOW_JOBS_SQL = """
SELECT DISTINCT workflow_name, name AS job_name FROM workflow_nodes
WHERE node_type = 'JOB' AND name NOT IN ('metrics_collector_job', 'synthetic_data_job', 'adhoc_perf_probe')
"""

_ENRICHED_SQL = """
WITH j AS (SELECT DISTINCT workflow_name, name AS job_name FROM workflow_nodes
           WHERE node_type = 'JOB'
             AND name NOT IN ('metrics_collector_job', 'synthetic_data_job', 'adhoc_perf_probe')),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workflow_run_id) AS rn FROM workflow_runs)
      WHERE rn = 1),
jr AS (SELECT DISTINCT job_run_id, execution_time, started_on FROM job_runs),
e AS (
  SELECT r.workflow_run_id, r.workflow_name, r.properties[j.job_name] AS job_run_id, j.job_name,
         coalesce(d.default_arguments['--job-language'], 'python') AS job_language,
         r.properties['TestSource'] AS source, r.properties['TestTarget'] AS target,
         d.runtime_version, d.worker_type, d.number_of_workers,
         CASE WHEN regexp_full_match(trim(r.properties['TestRows']), '[0-9]+')
              THEN CAST(trim(r.properties['TestRows']) AS INT) END AS number_of_rows,
         CASE WHEN regexp_full_match(trim(r.properties['TestColumns']), '[0-9]+')
              THEN CAST(trim(r.properties['TestColumns']) AS INT) END AS number_of_columns,
         r.collected_at
  FROM r JOIN j USING (workflow_name) LEFT JOIN job_definitions d ON d.job_name = j.job_name)
SELECT e.*, jr.execution_time, jr.started_on FROM e LEFT JOIN jr USING (job_run_id)
"""


def enrich_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured job of every workflow run with run id, language, runtime, workers and size."""
    return _enriched(spark, data_dir).select(*M.RUN_COLUMNS[:8], *M.RUN_COLUMNS[8:], "execution_time")


ENRICH_JOB_RUNS_SQL = f"""
WITH x AS ({_ENRICHED_SQL})
SELECT workflow_run_id, workflow_name, job_run_id, job_name, job_language, source, target,
       runtime_version, worker_type, number_of_workers, number_of_rows, number_of_columns, execution_time
FROM x
"""


def metric_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 300-second buckets of the three hours before collection, per run, job and metric."""
    t = _inputs(spark, data_dir)
    return M.metric_buckets(_enriched(spark, data_dir), t["metric_samples"])


_METRIC_TYPES_SQL = """
SELECT * FROM (VALUES ('etl.driver.aggregate.elapsedTime', 'count', 'avg', 'Elapsed_time', 'avg'),
  ('etl.driver.aggregate.bytesRead', 'count', 'sum', 'bytesRead', 'avg'),
  ('etl.driver.aggregate.recordsRead', 'count', 'sum', 'recordsRead', 'sum'),
  ('etl.driver.system.cpuSystemLoad', 'gauge', 'avg', 'cpuSystemLoad', 'avg'),
  ('etl.driver.jvm.heap.usage', 'gauge', 'avg', 'heap_usage', 'avg'),
  ('etl.driver.BlockManager.disk.diskSpaceUsed_MB', 'gauge', 'avg', 'diskSpaceUsed_MB', 'avg'))
  AS t(metric_name, metric_type, long_stat, wide_column, wide_stat)
"""

_BUCKETS_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
m AS ({_METRIC_TYPES_SQL}),
s AS (SELECT e.workflow_run_id, e.job_name, s.metric_name, s.value,
             e.collected_at - INTERVAL 10800 SECOND AS ws,
             floor((epoch_us(s.ts) - epoch_us(e.collected_at - INTERVAL 10800 SECOND)) / 300e6) AS k
      FROM metric_samples s JOIN m USING (metric_name, metric_type)
      JOIN e ON e.job_run_id = s.job_run_id AND e.job_name = s.job_name
      WHERE s.namespace = 'EtlRuntime' AND s.ts >= e.collected_at - INTERVAL 10800 SECOND
        AND s.ts < e.collected_at)
SELECT workflow_run_id, job_name, metric_name, ws + to_seconds(CAST(k * 300 AS BIGINT)) AS bucket_start,
       count(*) AS samples, avg(value) AS avg_value, sum(value) AS sum_value, max(value) AS max_value
FROM s GROUP BY ALL
"""

METRIC_BUCKETS_SQL = _BUCKETS_SQL


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long metrics report (seven rows per run and job), not yet written anywhere."""
    t = _inputs(spark, data_dir)
    return M.long_report(_enriched(spark, data_dir), t["metric_samples"])


_LONG_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
m AS ({_METRIC_TYPES_SQL}),
b AS ({_BUCKETS_SQL}),
f AS (SELECT workflow_run_id, job_name, metric_name,
             arg_min(avg_value, bucket_start) AS a, arg_min(sum_value, bucket_start) AS s
      FROM b GROUP BY ALL),
cols AS (SELECT workflow_run_id, workflow_name, job_run_id, job_name, job_language, source, target,
                runtime_version, number_of_workers, worker_type, number_of_rows, number_of_columns,
                strftime(collected_at, '%Y-%m-%d-%H-%M-%S') AS execution_timestamp, execution_time FROM e)
SELECT c.* EXCLUDE (execution_timestamp, execution_time), m.metric_name, c.execution_timestamp,
       coalesce(CASE WHEN m.long_stat = 'avg' THEN f.a ELSE f.s END, -1.0) AS metric_value
FROM cols c CROSS JOIN m
LEFT JOIN f ON f.workflow_run_id = c.workflow_run_id AND f.job_name = c.job_name AND f.metric_name = m.metric_name
UNION ALL
SELECT c.* EXCLUDE (execution_timestamp, execution_time), 'job_execution_time', c.execution_timestamp,
       coalesce(CAST(c.execution_time AS DOUBLE), -1.0)
FROM cols c
"""


def metric_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each reported metric since the last run of the same job on a workload of the same size and kind."""
    return M.report_drift(metrics_long(spark, data_dir), read_table(spark, data_dir, "workflow_runs"))


METRIC_REPORT_DRIFT_SQL = f"""
WITH rep AS ({_LONG_SQL}),
runs AS (SELECT workflow_run_id, any_value(collected_at) AS collected_at FROM workflow_runs GROUP BY 1),
lagged AS (
  SELECT workflow_run_id, job_name, metric_name, number_of_rows, number_of_columns, source, target, collected_at,
         lag(workflow_run_id) OVER s AS previous_run_id, lag(metric_value) OVER s AS previous_value, metric_value
  FROM rep JOIN runs USING (workflow_run_id) WHERE metric_value <> -1.0
  WINDOW s AS (PARTITION BY job_name, metric_name, number_of_rows, number_of_columns, source, target
               ORDER BY collected_at, workflow_run_id))
SELECT *, round(metric_value - previous_value, 6), metric_value / nullif(previous_value, 0)
FROM lagged WHERE previous_run_id IS NOT NULL
"""


def metrics_history_load(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Collect the long report and append it to a history table through a stage.

    The stage is this run's own folder; the history table is created with the
    stage's schema if missing, receives every staged row, and the stage is
    emptied afterwards.  Returns the rows this run appended.
    """
    from tidemark.sinks.files import staged_append

    history = history or new_folder(spark, "metrics_history")
    report = metrics_long(spark, data_dir)
    run_id = staged_append(spark, report, history)
    return spark.read.parquet(history).filter(F.col("_load_run") == run_id).drop("_load_run")


METRICS_HISTORY_LOAD_SQL = _LONG_SQL


def metrics_wide_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One wide row per run and job, written as CSV files under day/month/year folders."""
    from tidemark.sinks.files import read_wide_report, write_wide_report

    t = _inputs(spark, data_dir)
    wide = M.wide_report(_enriched(spark, data_dir), t["metric_samples"])
    out = out or new_folder(spark, "metrics_wide")
    write_wide_report(wide, out)
    return read_wide_report(spark, out)


METRICS_WIDE_REPORT_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
m AS ({_METRIC_TYPES_SQL}),
b AS ({_BUCKETS_SQL}),
f AS (SELECT b.workflow_run_id, b.job_name, m.wide_column,
             CASE WHEN m.wide_stat = 'avg' THEN arg_min(b.avg_value, b.bucket_start)
                  ELSE arg_min(b.sum_value, b.bucket_start) END AS v
      FROM b JOIN m USING (metric_name) GROUP BY b.workflow_run_id, b.job_name, m.wide_column, m.wide_stat)
SELECT e.workflow_run_id, e.workflow_name, e.job_run_id, e.job_name, e.job_language, e.source, e.target,
       e.runtime_version, e.worker_type, e.number_of_workers, e.number_of_rows, e.number_of_columns,
       coalesce(max(CASE WHEN wide_column = 'Elapsed_time' THEN v END), -1.0) AS Elapsed_time,
       coalesce(max(CASE WHEN wide_column = 'bytesRead' THEN v END), -1.0) AS bytesRead,
       coalesce(max(CASE WHEN wide_column = 'recordsRead' THEN v END), -1.0) AS recordsRead,
       coalesce(max(CASE WHEN wide_column = 'cpuSystemLoad' THEN v END), -1.0) AS cpuSystemLoad,
       coalesce(max(CASE WHEN wide_column = 'heap_usage' THEN v END), -1.0) AS heap_usage,
       coalesce(max(CASE WHEN wide_column = 'diskSpaceUsed_MB' THEN v END), -1.0) AS diskSpaceUsed_MB,
       strftime(e.collected_at, '%Y-%m-%d-%H-%M-%S') AS execution_timestamp
FROM e LEFT JOIN f ON f.workflow_run_id = e.workflow_run_id AND f.job_name = e.job_name
GROUP BY ALL
"""


def _format_of(job_name: F.Column) -> F.Column:
    return (F.when(job_name.contains("csv"), "csv").when(job_name.contains("json"), "json")
            .when(job_name.contains("parquet"), "parquet").otherwise("other"))


def format_language_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time and elapsed-time metric per file format, job language, workload size and target."""
    long = metrics_long(spark, data_dir)
    runtime = F.col("metric_name") == M.EXECUTION_TIME_METRIC
    elapsed = F.col("metric_name") == M.DRIVER_METRICS[0][0]
    known = F.col("metric_value") != M.MISSING
    return long.groupBy(
        _format_of(F.col("job_name")).alias("format"), "job_language", "number_of_rows", "target"
    ).agg(
        F.count(F.when(runtime & known, 1)).alias("runs"),
        F.avg(F.when(runtime & known, F.col("metric_value"))).alias("avg_execution_time"),
        F.avg(F.when(elapsed & known, F.col("metric_value"))).alias("avg_elapsed"),
    )


FORMAT_LANGUAGE_COMPARISON_SQL = f"""
WITH l AS ({_LONG_SQL})
SELECT CASE WHEN contains(job_name, 'csv') THEN 'csv' WHEN contains(job_name, 'json') THEN 'json'
            WHEN contains(job_name, 'parquet') THEN 'parquet' ELSE 'other' END AS format,
       job_language, number_of_rows, target,
       count(CASE WHEN metric_name = 'job_execution_time' AND metric_value <> -1.0 THEN 1 END) AS runs,
       avg(CASE WHEN metric_name = 'job_execution_time' AND metric_value <> -1.0 THEN metric_value END)
         AS avg_execution_time,
       avg(CASE WHEN metric_name = 'etl.driver.aggregate.elapsedTime' AND metric_value <> -1.0
                THEN metric_value END) AS avg_elapsed
FROM l GROUP BY ALL
"""


def runs_without_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured jobs whose report carries the -1.0 placeholder, and why."""
    long = metrics_long(spark, data_dir)
    runs = read_table(spark, data_dir, "job_runs").select("job_run_id").distinct().withColumn(
        "_known", F.lit(True))
    missing = (
        long.filter(F.col("metric_value") == M.MISSING)
        .groupBy("workflow_run_id", "job_name", "job_run_id")
        .agg(F.count(F.lit(1)).cast("int").alias("missing"))
    )
    return missing.join(runs, "job_run_id", "left").select(
        "workflow_run_id", "job_name", "job_run_id", "missing",
        F.when(F.col("job_run_id").isNull(), "no run id")
        .when(F.col("_known").isNull(), "no run").otherwise("no samples").alias("reason"),
    )


RUNS_WITHOUT_METRICS_SQL = f"""
WITH l AS ({_LONG_SQL})
SELECT workflow_run_id, job_name, job_run_id, CAST(count(*) AS INT) AS missing,
       CASE WHEN job_run_id IS NULL THEN 'no run id'
            WHEN job_run_id NOT IN (SELECT job_run_id FROM job_runs) THEN 'no run'
            ELSE 'no samples' END AS reason
FROM l WHERE metric_value = -1.0 GROUP BY workflow_run_id, job_name, job_run_id
"""


def late_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples stamped before their run started or over a minute after it ended."""
    runs = read_table(spark, data_dir, "job_runs").dropDuplicates(["job_run_id"]).select(
        "job_run_id", F.col("job_name").alias("_run_job"), "started_on", "execution_time")
    samples = read_table(spark, data_dir, "metric_samples").filter(F.col("job_run_id").isNotNull())
    run_end = F.timestamp_add("SECOND", F.col("execution_time") + 60, F.col("started_on"))
    late_by = F.expr("timestampdiff(MICROSECOND, _end, ts)") / 1e6
    return (
        samples.join(runs, "job_run_id")
        .withColumn("_end", run_end)
        .groupBy("job_run_id", F.col("_run_job").alias("job_name"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count(F.when(F.col("ts") < F.col("started_on"), 1)).alias("early"),
            F.count(F.when(F.col("ts") > F.col("_end"), 1)).alias("late"),
            F.max(F.when(F.col("ts") > F.col("_end"), late_by)).cast("double").alias("max_late_seconds"),
        )
        .filter((F.col("early") > 0) | (F.col("late") > 0))
    )


LATE_METRIC_SAMPLES_SQL = """
WITH r AS (SELECT DISTINCT job_run_id, job_name, started_on, execution_time FROM job_runs),
s AS (SELECT s.ts, r.job_run_id, r.job_name, r.started_on,
             r.started_on + to_seconds(r.execution_time + 60) AS e
      FROM metric_samples s JOIN r USING (job_run_id))
SELECT job_run_id, job_name, count(*) AS samples,
       count(CASE WHEN ts < started_on THEN 1 END) AS early,
       count(CASE WHEN ts > e THEN 1 END) AS late,
       max(CASE WHEN ts > e THEN (epoch_us(ts) - epoch_us(e)) / 1e6 END) AS max_late_seconds
FROM s GROUP BY job_run_id, job_name
HAVING count(CASE WHEN ts < started_on THEN 1 END) > 0 OR count(CASE WHEN ts > e THEN 1 END) > 0
"""


def workflow_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow run: measured jobs, unregistered jobs, total job time and first start."""
    return _enriched(spark, data_dir).groupBy("workflow_run_id", "workflow_name", "collected_at").agg(
        F.count(F.lit(1)).cast("int").alias("jobs"),
        F.count(F.when(F.col("job_run_id").isNull(), 1)).cast("int").alias("unregistered"),
        F.coalesce(F.sum("execution_time"), F.lit(0)).cast("bigint").alias("total_execution_time"),
        F.min("started_on").alias("first_start"),
    ).select("workflow_run_id", "workflow_name", "jobs", "unregistered", "total_execution_time",
             "first_start", "collected_at")


WORKFLOW_RUN_SUMMARY_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT workflow_run_id, workflow_name, CAST(count(*) AS INT) AS jobs,
       CAST(count(*) - count(job_run_id) AS INT) AS unregistered,
       coalesce(sum(execution_time), 0) AS total_execution_time, min(started_on) AS first_start, collected_at
FROM e GROUP BY workflow_run_id, workflow_name, collected_at
"""


def metric_series_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Gaps of more than a minute in each job run's metric series."""
    samples = (
        read_table(spark, data_dir, "metric_samples").filter(F.col("job_run_id").isNotNull())
        .select("job_run_id", "metric_name", "ts", "value").distinct()
    )
    series = Window.partitionBy("job_run_id", "metric_name").orderBy("ts")
    step = F.expr("timestampdiff(MICROSECOND, lag(ts) OVER (PARTITION BY job_run_id, metric_name "
                  "ORDER BY ts), ts)") / 1e6
    return (
        samples.withColumn("_step", step)
        .groupBy("job_run_id", "metric_name").agg(
            F.count(F.lit(1)).alias("samples"),
            F.count(F.when(F.col("_step") > gap_seconds, 1)).alias("gaps"),
            F.max("_step").cast("double").alias("longest_gap_seconds"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


METRIC_SERIES_GAPS_SQL = """
WITH s AS (SELECT DISTINCT job_run_id, metric_name, ts, value FROM metric_samples WHERE job_run_id IS NOT NULL),
d AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY job_run_id, metric_name ORDER BY ts)))
                / 1e6 AS step FROM s)
SELECT job_run_id, metric_name, count(*) AS samples, count(CASE WHEN step > 60 THEN 1 END) AS gaps,
       max(step) AS longest_gap_seconds, min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY job_run_id, metric_name
"""


def counter_total(spark: SparkSession, data_dir: str, first_day: str = "2024-01-02",
                  last_day: str = "2024-07-20", lookback_seconds: int = 60000) -> DataFrame:
    """Daily total of the custom counter for exact dimensions over a 60,000-second lookback.

    A lookback shorter than a day holds samples of at most one daily ``as_of``:
    the first midnight after the sample.  Each sample is assigned to that day
    (if within the lookback) and summed; days without samples still appear.
    """
    samples = read_table(spark, data_dir, "metric_samples").filter(
        (F.col("namespace") == "CustomCounters") & (F.col("metric_name") == "CUSTOM_COUNTER_1")
        & (F.size("dimensions") == 2)
        & (F.try_element_at("dimensions", F.lit("Type")) == "count")
        & (F.try_element_at("dimensions", F.lit("source")) == "ABC")
    )
    if lookback_seconds >= 86400:
        raise ValueError("lookback must be shorter than a day")
    next_midnight = F.timestamp_add("DAY", F.lit(1), F.date_trunc("DAY", F.col("ts")))
    assigned = samples.withColumn("as_of", next_midnight).filter(
        F.col("ts") >= F.timestamp_add("SECOND", F.lit(-lookback_seconds), F.col("as_of")))
    per_day = assigned.groupBy("as_of").agg(F.count(F.lit(1)).alias("samples"), F.sum("value").alias("total"))
    days = spark.sql(
        f"SELECT explode(sequence(TIMESTAMP_NTZ'{first_day} 00:00:00', TIMESTAMP_NTZ'{last_day} 00:00:00', "
        f"INTERVAL 1 DAY)) AS as_of")
    return days.join(per_day, "as_of", "left").select(
        "as_of", F.coalesce("samples", F.lit(0)).alias("samples"), "total")


COUNTER_TOTAL_SQL = """
WITH d AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-20', INTERVAL 1 DAY)) AS as_of),
s AS (SELECT * FROM metric_samples WHERE namespace = 'CustomCounters' AND metric_name = 'CUSTOM_COUNTER_1'
      AND cardinality(dimensions) = 2 AND dimensions['Type'] = 'count' AND dimensions['source'] = 'ABC')
SELECT d.as_of, count(s.value) AS samples, sum(s.value) AS total
FROM d LEFT JOIN s ON s.ts >= d.as_of - INTERVAL 60000 SECOND AND s.ts < d.as_of
GROUP BY d.as_of
"""


def job_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of execution time per job."""
    runs = read_table(spark, data_dir, "job_runs").dropDuplicates(["job_run_id"])
    return runs.groupBy("job_name").agg(
        F.count_distinct("job_run_id").alias("runs"),
        F.percentile_approx("execution_time", [0.5, 0.95], 10000).alias("_q"),
    ).select("job_name", "runs", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
             F.col("_q")[1].cast("bigint").alias("p95_seconds"))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each driver metric per job."""
    samples = read_table(spark, data_dir, "metric_samples").filter(F.col("namespace") == M.NAMESPACE)
    return samples.groupBy("job_name", "metric_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select("job_name", "metric_name", "samples", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
             F.col("_q")[2].alias("q99"))
