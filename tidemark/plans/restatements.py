"""How reported revenue changed afterwards, from the history that the versioned sales table keeps.

A report made at the end of a month shows the rows that were current then.  Rather than
listing every version under every month it was current in, each span of months counts
twice: as a gain where it begins and as a loss where it has ended.  Running sums over the
months, of which there are few, then give every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import feed_date
from tidemark.operators.versioning import OPEN
from tidemark.plans.sales_load import number_files, sales_versions
from tidemark.plans.sales_reports import read_feed
from tidemark.workspace import materialize


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans ``first .. last`` (whole numbers) of equal ``keys`` that overlap or touch, as one span each.

    Equal spans collapse before any shuffle, so a key has at most as many rows
    as there are pairs of months.
    """
    by_key = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > F.col("_reach") + 1, F.lit(True)).cast("int")
    return (
        spans.select(*keys, "first", "last").distinct()
        .withColumn("_reach", reach)
        .withColumn("_span", F.sum(starts).over(by_key))
        .groupBy(*keys, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_span")
    )


def _changes(spans: DataFrame, **amounts: F.Column) -> DataFrame:
    """``month, order_month`` and summed gains minus losses of each amount."""
    ends = F.explode(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("sign")),
                             F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("sign"))))
    return spans.withColumn("_end", ends).groupBy(F.col("_end.month").alias("month"), "order_month").agg(
        *[F.sum(F.when(F.col("_end.sign") > 0, a).otherwise(-a)).alias(name) for name, a in amounts.items()])


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every order month as reported at the end of every month in which files landed."""
    files = number_files(read_feed(spark, data_dir)).withColumn(
        "as_of_month", F.trunc("landed_at", "month").cast("date"))
    # One row per month in which files landed.
    months = files.groupBy("as_of_month").agg(F.max("batch_seq").alias("_last_batch")).withColumn(
        "month", F.row_number().over(Window.orderBy("as_of_month")))
    batches = materialize(files.join(months, "as_of_month").select(
        "batch_seq", "month", (F.col("batch_seq") == F.col("_last_batch")).alias("_closes")), "batches")

    # A version counts from the month of its first batch on, and in that of its last one only if no batch follows there.
    # Written, as rows and orders are summed apart.
    versions = materialize(
        sales_versions(spark, data_dir)
        .join(batches.select(F.col("batch_seq").alias("batchid_in"), F.col("month").alias("first")), "batchid_in")
        .join(batches.select(F.col("batch_seq").alias("batchid_out"), F.col("month").alias("_out"), "_closes"), "batchid_out", "left")
        .withColumn("last", F.when(F.col("batchid_out") == OPEN, F.lit(OPEN)).otherwise(
            F.col("_out") - F.when(F.col("_closes"), 0).otherwise(1)))
        .filter(F.col("first") <= F.col("last"))
        .select("OrderID", "message_digest", "TotalRevenue", "TotalProfit", "first", "last",
                F.trunc(feed_date(F.col("OrderDate")), "month").cast("date").alias("order_month")), "reported")
    stated = merged_spans(versions, ["message_digest", "order_month", "TotalRevenue", "TotalProfit"])
    ordered = merged_spans(versions.filter(F.col("OrderID").isNotNull()), ["OrderID", "order_month"])
    nothing = F.lit(0).cast("decimal(38,0)")
    changes = _changes(stated, rows=F.lit(1), revenue=F.coalesce("TotalRevenue", nothing), profit=F.coalesce("TotalProfit", nothing)) \
        .withColumn("orders", F.lit(0)).unionByName(
            _changes(ordered, orders=F.lit(1)).withColumns({"rows": F.lit(0), "revenue": nothing, "profit": nothing}))

    last = months.count()
    sums = ["rows", "orders", "revenue", "profit"]
    by_month = Window.partitionBy("order_month").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    # Sums hold from one change to the next, or to the last month of all.
    held = (
        changes.groupBy("order_month", "month").agg(*[F.sum(c).alias(c) for c in sums])
        .filter(F.col("month") <= last)
        .select("order_month", "month", F.lead("month", 1, last + 1).over(by_month).alias("_next"),
                *[F.sum(c).over(so_far).alias(c) for c in sums])
        .filter("rows > 0")
        .select("order_month", F.explode(F.sequence("month", F.col("_next") - 1)).alias("month"), *sums)
    )
    before = F.when(F.lag("month").over(by_month) == F.col("month") - 1, F.lag("revenue").over(by_month)).otherwise(nothing)
    return held.withColumn("restated", F.col("revenue") - before).join(months, "month").select(
        "as_of_month", "order_month", F.col("orders").cast("bigint"),
        *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("revenue", "profit", "restated")])


REVENUE_RESTATEMENTS_SQL = """
WITH files AS (SELECT *, row_number() OVER (ORDER BY landed_at, file_name) AS batch
               FROM (SELECT DISTINCT file_name, landed_at FROM sales_feed)),
months AS (SELECT date_trunc('month', landed_at)::DATE AS as_of_month, max(batch) AS last_batch FROM files GROUP BY 1),
current_rows AS (
  SELECT DISTINCT as_of_month, message_digest, OrderID, OrderDate, TotalRevenue, TotalProfit
  FROM months JOIN sales_versions ON last_batch BETWEEN batchid_in AND batchid_out),
dated AS (
  SELECT *, date_trunc('month', CASE
      WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(OrderDate, '%m/%d/%Y')
      WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OrderDate, '%Y-%m-%d') END)::DATE AS order_month
  FROM current_rows),
sums AS (
  SELECT as_of_month, order_month, count(DISTINCT OrderID) AS orders, coalesce(sum(TotalRevenue), 0) AS revenue,
         coalesce(sum(TotalProfit), 0) AS profit, dense_rank() OVER (ORDER BY as_of_month) AS at
  FROM dated GROUP BY 1, 2)
SELECT s.as_of_month, s.order_month, s.orders, s.revenue, s.profit, s.revenue - coalesce(p.revenue, 0) AS restated
FROM sums s LEFT JOIN sums p ON p.at = s.at - 1 AND p.order_month IS NOT DISTINCT FROM s.order_month
"""
