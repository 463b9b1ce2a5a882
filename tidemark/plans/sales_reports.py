"""Checks and profiles of the landed sales feed, run before a load.

The feed has one row per landed line; rows equal in ``(file_name, line_no,
landed_at)`` are copies of one line, so most checks count each line once
(``distinct_lines``).  Every check is a scan, a projection and at most one
aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import is_valid_mdy
from tidemark.functions.digest import row_digest
from tidemark.functions.sales import (
    LINE_ID,
    SALES_COLUMNS,
    SALES_FIELDS,
    SALES_MAX_LENGTH,
    SALES_TEXT_COLUMNS,
    sales_schema,
    target_name,
)
from tidemark.operators.mapping import apply_mapping, conform, length_violations
from tidemark.operators.ordering import number_in_order
from tidemark.sources.tables import read_table

AMOUNT_STORED = "decimal(38,0)"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_feed")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per landed line (copies of a line collapse).

    Rows equal in ``(file_name, line_no, landed_at)`` are whole copies, so a
    plain ``distinct`` gives the same rows as deduplicating on those columns
    and runs as a hash aggregation.  Copies are rare, so rows are first
    hash-partitioned by line: the aggregation then runs after the shuffle
    instead of building a map-side table of nearly every row.
    """
    return feed.repartition(*LINE_ID).distinct()


def sales_mapping() -> list[tuple[str, str, str, str]]:
    """The feed mapping: underscores dropped, types kept, plus an empty digest column."""
    return [(n, k, target_name(n), k) for n, k in SALES_FIELDS] + [
        ("message_digest", "string", "message_digest", "string")]


def sales_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sales mapping to every feed row (copies kept)."""
    return apply_mapping(read_feed(spark, data_dir), sales_mapping())


SALES_MAP_COLUMNS_SQL = """
SELECT Region, Country, Item_Type, Sales_Channel, Order_Priority, Order_Date, Order_ID, Ship_Date,
       Units_Sold, Unit_Price, Unit_Cost, Total_Revenue, Total_Cost, Total_Profit,
       CAST(NULL AS VARCHAR) AS message_digest
FROM sales_feed
"""


def sales_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values converted to stored types: whole-number decimals, halves away from zero."""
    numeric = ["Order_ID", "Units_Sold", "Unit_Price", "Unit_Cost",
               "Total_Revenue", "Total_Cost", "Total_Profit"]
    lines = distinct_lines(read_feed(spark, data_dir)).select(*LINE_ID, *numeric)
    return conform(lines, {c: AMOUNT_STORED for c in numeric})


SALES_CONFORM_TYPES_SQL = """
SELECT DISTINCT file_name, line_no, landed_at,
       CAST(Order_ID AS DECIMAL(38,0)) AS Order_ID, CAST(Units_Sold AS DECIMAL(38,0)) AS Units_Sold,
       CAST(round(Unit_Price) AS DECIMAL(38,0)) AS Unit_Price,
       CAST(round(Unit_Cost) AS DECIMAL(38,0)) AS Unit_Cost,
       CAST(round(Total_Revenue) AS DECIMAL(38,0)) AS Total_Revenue,
       CAST(round(Total_Cost) AS DECIMAL(38,0)) AS Total_Cost,
       CAST(round(Total_Profit) AS DECIMAL(38,0)) AS Total_Profit
FROM sales_feed
"""


def sales_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order or ship date is not a valid ``M/d/yyyy`` date."""
    lines = distinct_lines(read_feed(spark, data_dir))
    order_bad = F.coalesce(~is_valid_mdy(F.col("Order_Date")), F.lit(True))
    ship = F.col("Ship_Date")
    ship_bad = ship.isNotNull() & (ship != "") & ~is_valid_mdy(ship)
    cells = F.explode(F.array(
        F.struct(F.lit("Order_Date").alias("column_name"), F.col("Order_Date").alias("value"),
                 order_bad.alias("bad")),
        F.struct(F.lit("Ship_Date").alias("column_name"), ship.alias("value"), ship_bad.alias("bad")),
    )).alias("cell")
    return (lines.select(*LINE_ID, cells).filter("cell.bad")
            .select(*LINE_ID, "cell.column_name", "cell.value"))


_VALID_MDY_DUCK = """(regexp_full_match({c}, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{{4}}')
  AND try_cast(printf('%04d-%02d-%02d', TRY_CAST(split_part({c}, '/', 3) AS INT),
       TRY_CAST(split_part({c}, '/', 1) AS INT), TRY_CAST(split_part({c}, '/', 2) AS INT)) AS DATE) IS NOT NULL)"""

SALES_BAD_DATES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM sales_feed)
SELECT file_name, line_no, landed_at, 'Order_Date' AS column_name, Order_Date AS value FROM l
WHERE Order_Date IS NULL OR NOT {_VALID_MDY_DUCK.format(c="Order_Date")}
UNION ALL
SELECT file_name, line_no, landed_at, 'Ship_Date', Ship_Date FROM l
WHERE Ship_Date IS NOT NULL AND Ship_Date <> '' AND NOT {_VALID_MDY_DUCK.format(c="Ship_Date")}
"""

TOLERANCE = 0.005


def sales_totals_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose totals disagree with units times price or cost, or profit with revenue - cost."""
    lines = distinct_lines(read_feed(spark, data_dir))
    u, p, c = F.col("Units_Sold"), F.col("Unit_Price"), F.col("Unit_Cost")
    rev, cost, prof = F.col("Total_Revenue"), F.col("Total_Cost"), F.col("Total_Profit")
    checks = [("revenue", u * p, rev), ("cost", u * c, cost), ("profit", rev - cost, prof)]
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), e.cast("double").alias("expected"),
                 f.cast("double").alias("found"))
        for n, e, f in checks
    ])).alias("cell")
    return (
        lines.select(*LINE_ID, cells)
        .filter(F.abs(F.col("cell.expected") - F.col("cell.found")) > TOLERANCE)
        .select(*LINE_ID, "cell.check_name", "cell.expected", "cell.found")
    )


SALES_TOTALS_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_feed),
c AS (
  SELECT file_name, line_no, landed_at, 'revenue' AS check_name,
         Units_Sold * Unit_Price AS expected, Total_Revenue AS found FROM l
  UNION ALL SELECT file_name, line_no, landed_at, 'cost', Units_Sold * Unit_Cost, Total_Cost FROM l
  UNION ALL SELECT file_name, line_no, landed_at, 'profit', Total_Revenue - Total_Cost, Total_Profit FROM l)
SELECT * FROM c WHERE abs(expected - found) > 0.005
"""


def sales_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record column: lines, NULLs, empty texts, distinct values and longest text."""
    lines = distinct_lines(read_feed(spark, data_dir))
    text = set(SALES_TEXT_COLUMNS)
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if name in text else
             F.when(F.col(name) == 0, F.lit(0)).otherwise(F.col(name)).cast("string")).alias("value"),
            F.lit(name in text).alias("is_text"),
        )
        for name in SALES_COLUMNS
    ])).alias("cell")
    value = F.col("cell.value")
    return (
        lines.select(cells)
        .groupBy(F.col("cell.column_name").alias("column_name"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(value.isNull(), 1)).alias("nulls"),
            F.count(F.when(F.col("cell.is_text") & (value == ""), 1)).alias("empties"),
            F.count_distinct(value).alias("distinct_values"),
            F.max(F.when(F.col("cell.is_text"), F.length(value))).cast("int").alias("max_length"),
        )
    )


SALES_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) AS lines, count(*) - count({n}) AS nulls,
       {f"count(CASE WHEN {n} = '' THEN 1 END)" if k == "string" else "0"} AS empties,
       count(DISTINCT {n}) AS distinct_values,
       {f"max(length({n}))" if k == "string" else "CAST(NULL AS INT)"} AS max_length
FROM (SELECT DISTINCT * FROM sales_feed)"""
    for n, k in SALES_FIELDS
)


def sales_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per landed file: all rows, distinct lines and the last line number."""
    return read_feed(spark, data_dir).groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.max("line_no").alias("last_line"),
    )


SALES_LINES_PER_FILE_SQL = """
SELECT file_name, landed_at, count(*) AS rows, count(DISTINCT line_no) AS lines, max(line_no) AS last_line
FROM sales_feed GROUP BY file_name, landed_at
"""


def top_orders_by_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders re-sent most often: a skew check before a merge."""
    lines = distinct_lines(read_feed(spark, data_dir)).filter(F.col("Order_ID").isNotNull())
    per_order = lines.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.struct(*SALES_COLUMNS)).alias("distinct_values"),
    )
    top = per_order.orderBy(F.col("lines").desc(), F.col("Order_ID").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("Order_ID").asc()))
        .cast("int").alias("rank"),
        "Order_ID", "lines", "files", "distinct_values",
    )


TOP_ORDERS_BY_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_feed WHERE Order_ID IS NOT NULL),
o AS (SELECT Order_ID, count(*) AS lines, count(DISTINCT file_name) AS files,
             count(DISTINCT (Region, Country, Item_Type, Sales_Channel, Order_Priority, Order_Date,
                             Order_ID, Ship_Date, Units_Sold, Unit_Price, Unit_Cost, Total_Revenue,
                             Total_Cost, Total_Profit)) AS distinct_values
      FROM l GROUP BY Order_ID)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, Order_ID) AS INT) AS rank, Order_ID, lines, files,
       distinct_values
FROM o ORDER BY lines DESC, Order_ID LIMIT 10
"""


def sales_row_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each line's 14 values and a dense group number per distinct tuple.

    Groups are numbered in the order of their earliest line; numbering is
    distributed (see ``number_in_order``) and joined back on the digest.
    """
    lines = distinct_lines(read_feed(spark, data_dir)).select(
        *LINE_ID, row_digest(sales_schema(), SALES_COLUMNS).alias("message_digest"))
    first_line = lines.groupBy("message_digest").agg(
        F.min(F.struct("landed_at", "file_name", "line_no")).alias("_first"))
    groups = number_in_order(first_line, [F.col("_first")], "digest_group").drop("_first")
    return lines.join(groups, "message_digest").select(*LINE_ID, "message_digest", "digest_group")


def sales_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with some line delivered more than once."""
    per_line = read_feed(spark, data_dir).groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_line.groupBy("file_name", "landed_at").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("_n").cast("bigint").alias("rows"),
            F.max("_n").cast("bigint").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


SALES_REDELIVERED_FILES_SQL = """
WITH p AS (SELECT file_name, landed_at, line_no, count(*) AS n FROM sales_feed GROUP BY ALL)
SELECT file_name, landed_at, count(*) AS lines, sum(n) AS rows, max(n) AS copies
FROM p GROUP BY file_name, landed_at HAVING max(n) > 1
"""

_BUSINESS_DATE = r"landing/sales/(\d{4})/(\d{2})/(\d{2})/"


def sales_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after files of a later business date.

    ``overtaken`` counts files with a later business date that landed
    earlier.  Rather than comparing every pair of files, each file is paired
    only with the distinct *business dates* above its own whose first file
    landed before it (a small, bounded set), and a running count per business
    date ordered by landing time gives how many files of that date had landed
    before it.
    """
    feed = read_feed(spark, data_dir)
    files = feed.select("file_name", "landed_at").distinct().withColumn(
        "business_date",
        F.make_date(*[F.regexp_extract("file_name", _BUSINESS_DATE, i).try_cast("int") for i in (1, 2, 3)]),
    )
    # Business dates come from a yyyy/MM/dd path part, so there are at most
    # 9999 * 366 of them whatever the data size: a proven bound for broadcast.
    # A date can only overtake a file that landed after the date's first file.
    dates = F.broadcast(files.groupBy(F.col("business_date").alias("date")).agg(
        F.min("landed_at").alias("_first_landed")))
    probes = files.join(dates, (F.col("date") > F.col("business_date"))
                        & (F.col("_first_landed") < F.col("landed_at"))).select(
        "file_name", "landed_at", "date", F.lit(1).alias("_probe"))
    points = files.select("file_name", "landed_at", F.col("business_date").alias("date"),
                          F.lit(0).alias("_probe"))
    # Points sort before probes at equal time only when strictly earlier: probes first on ties.
    ordered = Window.partitionBy("date").orderBy("landed_at", F.col("_probe").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    counted = (
        probes.unionByName(points)
        .withColumn("_earlier", F.sum(1 - F.col("_probe")).over(ordered))
        .filter(F.col("_probe") == 1)
        .groupBy("file_name", "landed_at").agg(F.sum("_earlier").cast("bigint").alias("overtaken"))
    )
    return (
        files.join(counted, ["file_name", "landed_at"])
        .filter(F.col("overtaken") > 0)
        .select("file_name", "landed_at", "business_date",
                F.datediff(F.to_date("landed_at"), F.col("business_date")).alias("lag_days"),
                "overtaken")
    )


SALES_LATE_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT file_name, landed_at,
              make_date(CAST(regexp_extract(file_name, 'landing/sales/(\d{4})/(\d{2})/(\d{2})/', 1) AS INT),
                        CAST(regexp_extract(file_name, 'landing/sales/(\d{4})/(\d{2})/(\d{2})/', 2) AS INT),
                        CAST(regexp_extract(file_name, 'landing/sales/(\d{4})/(\d{2})/(\d{2})/', 3) AS INT))
                AS business_date
           FROM sales_feed)
SELECT a.file_name, a.landed_at, a.business_date,
       CAST(date_diff('day', a.business_date, CAST(a.landed_at AS DATE)) AS INT) AS lag_days,
       count(*) AS overtaken
FROM f a JOIN f b ON b.business_date > a.business_date AND b.landed_at < a.landed_at
GROUP BY ALL
"""


def sales_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line and text column longer than the target table declares."""
    lines = distinct_lines(read_feed(spark, data_dir))
    return length_violations(lines, SALES_MAX_LENGTH, LINE_ID,
                             {c: target_name(c) for c in SALES_MAX_LENGTH})


SALES_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT file_name, line_no, landed_at, '{target_name(c)}' AS column_name,
       CAST(length({c}) AS INT) AS value_length, {n} AS max_length
FROM (SELECT DISTINCT * FROM sales_feed) WHERE length({c}) > {n}"""
    for c, n in SALES_MAX_LENGTH.items()
)


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines (exact) and distinct orders (HyperLogLog estimate, ~1% error) per landing day."""
    feed = read_feed(spark, data_dir)
    day = F.to_date("landed_at").alias("landed_date")
    # Counted apart: next to a distinct count, Spark would keep one sketch of orders per line instead of per day.
    orders = feed.groupBy(day).agg(F.approx_count_distinct("Order_ID", 0.01).alias("orders"))
    lines = feed.select(*LINE_ID).dropna().repartition(*LINE_ID).distinct().groupBy(day).agg(F.count(F.lit(1)).alias("lines"))
    return orders.unionByName(lines, allowMissingColumns=True).groupBy("landed_date").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"), F.sum("orders").cast("bigint").alias("orders"))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A preview: at most ``n`` feed rows, in no particular order."""
    return read_feed(spark, data_dir).limit(n)
