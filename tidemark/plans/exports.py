"""Exports of what changed in the current sales rows, for systems that keep a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.versioning import OPEN
from tidemark.plans.sales_load import KEY, TARGET_COLUMNS, sales_versions
from tidemark.plans.sales_reports import read_feed
from tidemark.workspace import materialize, new_folder

PROGRESS = "first_batch bigint, last_batch bigint, folder string"


def changed_records(versions: DataFrame, k: int, key: str, digest: str | None = None) -> DataFrame:
    """Current records of every key whose records differ from those after batch ``k``, with ``change`` (new or changed).

    A key's records are the distinct rows open at the time, so a key that was
    only sent again, or changed and changed back, gives nothing.  Rows without
    a key stand for themselves: each one inserted after ``k`` is new.  ``digest``
    names a column that tells records apart; without it all columns are compared.
    """
    data = [c for c in versions.columns if c not in ("batchid_in", "batchid_out")]
    value = F.col(digest) if digest else F.struct(*[c for c in data if c != key])
    known, now = F.col("batchid_in").cast("bigint") <= k, F.col("batchid_out") == OPEN
    then = known & (F.col("batchid_out") >= k)
    # Equal copies collapse before the shuffle, so a key sent very often costs one row per record.
    records = versions.filter(F.col(key).isNotNull() & (then | now)).groupBy(key, value.alias("_value")).agg(
        F.bool_or(then).alias("_then"), F.bool_or(now).alias("_now"))
    keys = records.groupBy(key).agg(
        F.bool_or(F.col("_then") != F.col("_now")).alias("_differs"), F.bool_or("_then").alias("_known")).filter("_differs")
    change = F.when(F.col("_known"), "changed").otherwise("new").alias("change")
    unkeyed = versions.filter(F.col(key).isNull() & ~known)
    return versions.filter(now).join(keys, key).select(change, *data).distinct().unionByName(
        unkeyed.select(F.lit("new").alias("change"), *data))


def export_sales_changes(spark: SparkSession, data_dir: str, k: int | None = None, out: str | None = None) -> DataFrame:
    """Write the orders that changed since batch ``k`` to files under ``out`` and note how far the export got.

    Without ``k`` an export goes on where the last one to ``out`` ended; the
    first one starts after the middle batch.  The note is written last, so a
    stopped export is made again.  Returns the exported rows.
    """
    out = out or new_folder(spark, "sales_changes")
    last = read_feed(spark, data_dir).select("file_name", "landed_at").distinct().count()
    spark.createDataFrame([], PROGRESS).write.mode("ignore").parquet(f"{out}/progress")
    if k is None:
        done = spark.read.schema(PROGRESS).parquet(f"{out}/progress").agg(F.max("last_batch")).first()[0]
        k = (last + 1) // 2 if done is None else done
    folder = new_folder(spark, "export").rsplit("/", 1)[1]
    # Only what was open after batch k or is open now tells what changed; it is written once and read by each step.
    versions = materialize(sales_versions(spark, data_dir).filter(
        (F.col("batchid_out") == OPEN) | ((F.col("batchid_in") <= k) & (F.col("batchid_out") >= k)) | (F.col("OrderID").isNull())), "versions")
    changed_records(versions, k, KEY[0], "message_digest").select(
        "change", *TARGET_COLUMNS, "message_digest").write.parquet(f"{out}/{folder}")
    spark.createDataFrame([(k + 1, last, folder)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{out}/progress")
    return spark.read.parquet(f"{out}/{folder}")
