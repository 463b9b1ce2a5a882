"""Pre-load checks of the sales feed against DuckDB queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from tidemark.plans import sales_reports as R

CASES = [
    (R.sales_map_columns, R.SALES_MAP_COLUMNS_SQL),
    (R.sales_conform_types, R.SALES_CONFORM_TYPES_SQL),
    (R.sales_bad_dates, R.SALES_BAD_DATES_SQL),
    (R.sales_totals_mismatch, R.SALES_TOTALS_MISMATCH_SQL),
    (R.sales_value_profile, R.SALES_VALUE_PROFILE_SQL),
    (R.sales_lines_per_file, R.SALES_LINES_PER_FILE_SQL),
    (R.top_orders_by_lines, R.TOP_ORDERS_BY_LINES_SQL),
    (R.sales_redelivered_files, R.SALES_REDELIVERED_FILES_SQL),
    (R.sales_late_files, R.SALES_LATE_FILES_SQL),
    (R.sales_constraint_violations, R.SALES_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_digest_groups_equal_tuples(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = R.sales_row_digest(spark, data_dir)
    con = duck(data_dir)
    # Dense group numbers in order of each tuple's earliest line.
    want = con.execute("""
        WITH l AS (SELECT DISTINCT * FROM sales_feed),
        g AS (SELECT Region, Country, Item_Type, Sales_Channel, Order_Priority, Order_Date, Order_ID,
                     Ship_Date, Units_Sold, Unit_Price, Unit_Cost, Total_Revenue, Total_Cost,
                     Total_Profit, min((landed_at, file_name, line_no)) AS f
              FROM l GROUP BY ALL),
        n AS (SELECT *, row_number() OVER (ORDER BY f) AS grp FROM g)
        SELECT l.file_name, l.line_no, l.landed_at, n.grp FROM l JOIN n ON
          l.Region IS NOT DISTINCT FROM n.Region AND l.Country IS NOT DISTINCT FROM n.Country
          AND l.Item_Type IS NOT DISTINCT FROM n.Item_Type
          AND l.Sales_Channel IS NOT DISTINCT FROM n.Sales_Channel
          AND l.Order_Priority IS NOT DISTINCT FROM n.Order_Priority
          AND l.Order_Date IS NOT DISTINCT FROM n.Order_Date AND l.Order_ID IS NOT DISTINCT FROM n.Order_ID
          AND l.Ship_Date IS NOT DISTINCT FROM n.Ship_Date AND l.Units_Sold IS NOT DISTINCT FROM n.Units_Sold
          AND l.Unit_Price IS NOT DISTINCT FROM n.Unit_Price AND l.Unit_Cost IS NOT DISTINCT FROM n.Unit_Cost
          AND l.Total_Revenue IS NOT DISTINCT FROM n.Total_Revenue
          AND l.Total_Cost IS NOT DISTINCT FROM n.Total_Cost
          AND l.Total_Profit IS NOT DISTINCT FROM n.Total_Profit""").fetchall()
    got_rows = rows_of_spark(got.select("file_name", "line_no", "landed_at", "digest_group"))
    assert sorted(got_rows.elements(), key=repr) == sorted(
        [tuple(r) for r in want], key=repr)
    assert got.filter(F.length("message_digest") != 64).count() == 0
    assert got.select("message_digest").distinct().count() == got.select("digest_group").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approx_distinct_orders_within_tolerance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = dict(duck(data_dir).execute(
        "SELECT CAST(landed_at AS DATE), count(DISTINCT Order_ID) FROM sales_feed GROUP BY 1").fetchall())
    for r in R.approx_distinct_orders_per_day(spark, data_dir).collect():
        assert abs(r.orders - want[r.landed_date]) <= 0.05 * want[r.landed_date]


def test_limit_rows_caps_and_keeps_rows(spark, sf_mid):
    got = R.limit_rows(spark, sf_mid, 20)
    assert got.count() == 20
    assert got.exceptAll(R.read_feed(spark, sf_mid)).count() == 0
