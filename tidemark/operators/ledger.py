"""The batch ledger: one row per target table and load batch.

Columns: ``tablename, batch_id, batch_ts, start_ts, end_ts, batch_status``.
A load appends ``INITIALIZED`` before staging and marks the batch ``DONE``
when the merge has been written.  Batch ids grow per table: the next id is
the highest id of any status plus one, so ids of failed loads are never
reused.

The functions here are plain DataFrame operators over ledger rows; per-table
aggregates are joined back with ordinary joins, which adaptive execution turns
into broadcasts when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INITIALIZED = "INITIALIZED"
DONE = "DONE"

LEDGER_SCHEMA = T.StructType([
    T.StructField("tablename", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("batch_ts", T.TimestampNTZType(), False),
    T.StructField("start_ts", T.TimestampNTZType(), False),
    T.StructField("end_ts", T.TimestampNTZType(), True),
    T.StructField("batch_status", T.StringType(), False),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end`` (time-zone independent for TIMESTAMP_NTZ)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _ts(value: dt.datetime | str):
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def next_batch_ids(ledger: DataFrame) -> DataFrame:
    """Per table: the batch id its next load gets (highest id of any status plus one)."""
    return ledger.groupBy("tablename").agg(
        (F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("bigint").alias("next_batch_id"))


def begin_batches(ledger: DataFrame, now: dt.datetime | str) -> DataFrame:
    """The rows a load appends to open a new batch of every table in ``ledger``."""
    return next_batch_ids(ledger).select(
        "tablename",
        F.col("next_batch_id").alias("batch_id"),
        _ts(now).alias("batch_ts"),
        _ts(now).alias("start_ts"),
        F.lit(None).cast("timestamp_ntz").alias("end_ts"),
        F.lit(INITIALIZED).alias("batch_status"),
    )


def finish_batches(ledger: DataFrame, now: dt.datetime | str) -> DataFrame:
    """The ledger after marking each table's highest INITIALIZED batch DONE at ``now``.

    Every row carrying that batch id is marked, whatever its status; older
    unfinished batches stay as they are.  Rows are neither added nor removed.
    """
    newest_open = ledger.filter(F.col("batch_status") == INITIALIZED).groupBy("tablename").agg(
        F.max("batch_id").alias("_finish"))
    hit = F.col("_finish").isNotNull() & (F.col("batch_id") == F.col("_finish"))
    return ledger.join(newest_open, "tablename", "left").select(
        "tablename",
        "batch_id",
        "batch_ts",
        "start_ts",
        F.when(hit, _ts(now)).otherwise(F.col("end_ts")).alias("end_ts"),
        F.when(hit, F.lit(DONE)).otherwise(F.col("batch_status")).alias("batch_status"),
    )


def last_done(ledger: DataFrame) -> DataFrame:
    """Restart point per table: the highest DONE batch and the batches pending above it."""
    done = ledger.filter(F.col("batch_status") == DONE)
    per_table = ledger.groupBy("tablename").agg(
        F.max(F.when(F.col("batch_status") == DONE, F.col("batch_id"))).alias("last_done"))
    done_end = (
        done.groupBy("tablename", "batch_id").agg(F.max("end_ts").alias("done_end_ts"))
        .withColumnRenamed("batch_id", "last_done")
    )
    batches = ledger.groupBy("tablename", "batch_id").agg(
        F.max(F.when(F.col("batch_status") == DONE, 1).otherwise(0)).alias("_has_done"))
    pending = (
        batches.join(per_table, "tablename")
        .filter((F.col("_has_done") == 0)
                & (F.col("last_done").isNull() | (F.col("batch_id") > F.col("last_done"))))
        .groupBy("tablename").agg(F.count(F.lit(1)).alias("pending"))
    )
    return (
        per_table.join(done_end, ["tablename", "last_done"], "left")
        .join(pending, "tablename", "left")
        .select("tablename", F.col("last_done").cast("bigint"), "done_end_ts",
                F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"))
    )


def unfinished(ledger: DataFrame) -> DataFrame:
    """Batches opened but never finished, and whether a later batch of the table finished."""
    batches = ledger.groupBy("tablename", "batch_id").agg(
        F.max(F.when(F.col("batch_status") == INITIALIZED, 1).otherwise(0)).alias("_init"),
        F.max(F.when(F.col("batch_status") == DONE, 1).otherwise(0)).alias("_done"),
        F.min("start_ts").alias("first_start_ts"),
    )
    top_done = ledger.filter(F.col("batch_status") == DONE).groupBy("tablename").agg(
        F.max("batch_id").alias("_top_done"))
    return (
        batches.filter((F.col("_init") == 1) & (F.col("_done") == 0))
        .join(top_done, "tablename", "left")
        .select(
            "tablename", "batch_id", "first_start_ts",
            F.coalesce(F.col("_top_done") > F.col("batch_id"), F.lit(False)).alias("later_done"),
        )
    )


def conflicts(ledger: DataFrame) -> DataFrame:
    """Batch ids that two loads of one table took at once (several distinct ``batch_ts``)."""
    return (
        ledger.groupBy("tablename", "batch_id").agg(
            F.count_distinct("batch_ts").alias("timestamps"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("batch_status") == DONE, 1).otherwise(0)).cast("bigint").alias("done_rows"),
        )
        .filter(F.col("timestamps") > 1)
    )


def durations(ledger: DataFrame) -> DataFrame:
    """Per table: finished batches, mean and longest load time in seconds, failed batches."""
    rows = ledger.dropDuplicates()
    seconds = micros_between("start_ts", "end_ts") / 1e6
    done = rows.filter(F.col("batch_status") == DONE)
    timing = done.groupBy("tablename").agg(
        F.count_distinct("batch_id", "batch_ts").alias("done_batches"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
    per_batch = rows.groupBy("tablename", "batch_id").agg(
        F.max(F.when(F.col("batch_status") == DONE, 1).otherwise(0)).alias("_done"))
    failed = per_batch.groupBy("tablename").agg(
        F.sum(1 - F.col("_done")).cast("bigint").alias("failed"))
    return failed.join(timing, "tablename", "left").select(
        "tablename",
        F.coalesce(F.col("done_batches"), F.lit(0)).cast("bigint").alias("done_batches"),
        F.col("avg_seconds").cast("double"),
        F.col("max_seconds").cast("double"),
        "failed",
    )


LOAD = ["tablename", "batch_id", "batch_ts"]


def load_files(files: DataFrame) -> DataFrame:
    """The log of written files with each ``file_path`` once (later entries for a path are copies)."""
    return files.dropDuplicates(["file_path"])


def stale_files(ledger: DataFrame, files: DataFrame, before: dt.datetime | str) -> DataFrame:
    """Files of loads begun before ``before`` that never finished, with ``in_ledger``: whether the ledger knows the load.

    A load is one ``(tablename, batch_id, batch_ts)``: another load of the
    same batch id says nothing about it.
    """
    loads = ledger.groupBy(*LOAD).agg(F.bool_or(F.col("batch_status") == DONE).alias("_done"))
    return (
        files.filter(F.col("batch_ts") < _ts(before)).join(loads, LOAD, "left")
        .filter(~F.coalesce("_done", F.lit(False)))
        .withColumn("in_ledger", F.col("_done").isNotNull()).drop("_done")
    )


def throughput(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per finished load: seconds it took, rows of each kind it wrote, and rows per second (NULL without a duration)."""
    kinds = ["staged", "inserted", "closed"]
    loads = ledger.filter(F.col("batch_status") == DONE).groupBy(*LOAD).agg(
        F.min("start_ts").alias("_start"), F.max("end_ts").alias("_end")).withColumn(
            "seconds", (micros_between("_start", "_end") / 1e6).cast("double"))
    rows = files.groupBy(*LOAD).agg(
        *[F.sum(F.when(F.col("row_kind") == k, F.col("row_count"))).alias(k) for k in kinds])
    per_second = [F.when(F.col("seconds") > 0, F.col(k) / F.col("seconds")).alias(f"{k}_per_second") for k in kinds]
    return loads.join(rows, LOAD, "left").fillna(0, kinds).select(*LOAD, "seconds", *kinds, *per_second)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)
