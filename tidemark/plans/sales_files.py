"""File copies of the sales feed: format round trips, partitioned and repartitioned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.sales_reports import read_feed
from tidemark.sinks.files import check_format, read_dataset, write_dataset
from tidemark.workspace import new_folder

PART_SUFFIX = "_part"
RECORDS_PER_FILE = 250_000  # a CSV file whose values may hold line breaks is read by one task


def copy_sales_to_files(spark: SparkSession, data_dir: str, fmt: str = "csv",
                        out: str | None = None) -> DataFrame:
    """Write every feed row as CSV (with a header), JSON or Parquet and read it back unchanged."""
    fmt = check_format(fmt)
    feed = read_feed(spark, data_dir)
    out = out or new_folder(spark, f"sales_{fmt}")
    write_dataset(feed, out, fmt, records_per_file=RECORDS_PER_FILE)
    return read_dataset(spark, out, fmt, feed.schema)


def write_partitioned(df: DataFrame, out: str, partition_by: list[str]) -> None:
    """Parquet with one folder per value of each partition column.

    Folders are named ``<column>_part=_<value>``, which keeps empty text apart from NULL; the column itself stays in
    the data files so every value reads back exactly (a folder name cannot
    tell empty text from NULL).
    """
    parts = [F.concat(F.lit("_"), F.col(c)).alias(c + PART_SUFFIX) for c in partition_by]
    writer = df.select("*", *parts).write
    if partition_by:
        writer = writer.partitionBy(*[c + PART_SUFFIX for c in partition_by])
    writer.parquet(out)


def read_partitioned(spark: SparkSession, out: str, partition_by: list[str]) -> DataFrame:
    df = spark.read.parquet(out)
    return df.drop(*[c + PART_SUFFIX for c in partition_by])


def sink_partitioned(spark: SparkSession, data_dir: str, partition_by: list[str] | None = None,
                     out: str | None = None) -> DataFrame:
    """Write the feed as Parquet partitioned by region, read it back and count rows per region."""
    partition_by = ["Region"] if partition_by is None else partition_by
    out = out or new_folder(spark, "sales_partitioned")
    write_partitioned(read_feed(spark, data_dir), out, partition_by)
    back = read_partitioned(spark, out, partition_by)
    return back.groupBy("Region").agg(F.count(F.lit(1)).alias("rows"))


def repartition_output(spark: SparkSession, data_dir: str, numpart: int = 8,
                       out: str | None = None) -> DataFrame:
    """Write the feed spread over ``numpart`` output files and read it back.

    Where the feed is stored in enough parts, each file is made of whole ones, and no row moves.
    Else rows are dealt out in turn as they were read, so that lines of one landed file stay
    next to each other, which keeps what moves and what is written small.
    """
    out = out or new_folder(spark, "sales_repartitioned")
    feed = read_feed(spark, data_dir)
    parts = feed.rdd.getNumPartitions()
    # A part without rows could leave a file out; telling them apart reads no column.
    if parts >= numpart and feed.select(F.spark_partition_id()).distinct().count() == parts:
        spread = feed.coalesce(numpart)
    else:
        dealt = feed.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(numpart)).cast("int"))
        spread = dealt.repartitionById(numpart, "_part").drop("_part")
    spread.write.parquet(out)
    return spark.read.parquet(out)
