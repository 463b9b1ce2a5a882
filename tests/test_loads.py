"""Versioned sales and spec loads against batch-by-batch SQL loads in DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import _norm, duck, rows_of_spark
from tests.sequential_sql import sequential_load
from tidemark.plans import spec_load as P

SALES_TARGET = ["Region", "Country", "ItemType", "SalesChannel", "OrderPriority", "OrderDate",
                "OrderID", "ShipDate", "UnitsSold", "UnitPrice", "UnitCost", "TotalRevenue",
                "TotalCost", "TotalProfit"]

SALES_STAGED_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_feed),
f AS (SELECT file_name, landed_at, dense_rank() OVER (ORDER BY landed_at, file_name) AS batch_id
      FROM (SELECT DISTINCT file_name, landed_at FROM l))
SELECT f.batch_id, Region, Country, Item_Type AS ItemType, Sales_Channel AS SalesChannel,
       Order_Priority AS OrderPriority, Order_Date AS OrderDate, Order_ID AS OrderID,
       Ship_Date AS ShipDate, Units_Sold AS UnitsSold, Unit_Price AS UnitPrice, Unit_Cost AS UnitCost,
       Total_Revenue AS TotalRevenue, Total_Cost AS TotalCost, Total_Profit AS TotalProfit
FROM l JOIN f USING (file_name, landed_at)
WHERE coalesce(length(Region), 0) <= 128 AND coalesce(length(Country), 0) <= 128
  AND coalesce(length(Item_Type), 0) <= 64 AND coalesce(length(Sales_Channel), 0) <= 128
  AND coalesce(length(Order_Priority), 0) <= 128 AND coalesce(length(Order_Date), 0) <= 128
  AND coalesce(length(Ship_Date), 0) <= 128
"""

AMOUNTS = {"UnitPrice", "UnitCost", "TotalRevenue", "TotalCost", "TotalProfit"}


def _sales_expected(data_dir):
    rows = sequential_load(duck(data_dir), SALES_STAGED_SQL, ["OrderID"], SALES_TARGET)
    names = ["batchid_in", "batchid_out", *SALES_TARGET]
    out = Counter()
    for r in rows:
        vals = [round_half_away(v) if n in AMOUNTS and v is not None else v for n, v in zip(names, r)]
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def round_half_away(x: float, places: int = 0) -> float:
    """Round the decimal value a double prints as, halves away from zero."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


SPEC_COLS = ["id", "col1", "col2", "col3", "col4", "col5"]
SPEC_STAGED_SQL = """
SELECT batch_no AS batch_id, id, col1, col2, col3, col4, col5 FROM spec_batches
WHERE id IS NOT NULL AND col1 IS NOT NULL AND coalesce(length(col2), 0) <= 64
  AND coalesce(length(col3), 0) <= 64
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spec_versions_match_sequential_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = sequential_load(duck(data_dir), SPEC_STAGED_SQL, ["id", "col1"], SPEC_COLS)
    want = Counter(tuple(_norm(round_half_away(v, 4) if i >= 6 and v is not None else v) for i, v in enumerate(r))
                   for r in rows)
    got = rows_of_spark(P.spec_versions(spark, data_dir).drop("message_digest"))
    assert got == want


def test_spec_two_batch_laws(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    merged = P.spec_merge_two_batches(spark, data_dir)
    changed = P.spec_changed_rows(spark, data_dir)
    new = P.spec_new_rows(spark, data_dir)
    staged1 = P.stage_spec_rows(P._spec_rows(spark, data_dir).filter("batch_no = 1"), P.load_spec())[0]
    assert merged.count() == staged1.count() + new.count()
    closed = merged.filter(F.col("batchid_out") == 1).select("batchid_in", *SPEC_COLS)
    assert rows_of_spark(closed) == rows_of_spark(changed)


def test_persisted_spec_load_matches_one_pass(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    loaded = P.load_spec_versioned(spark, data_dir)
    assert rows_of_spark(loaded) == rows_of_spark(P.spec_versions(spark, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spec_constraint_violations(spark, data_root, folder):
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, folder)
    assert_same(P.spec_constraint_violations(spark, data_dir), duck(data_dir), P.SPEC_CONSTRAINT_VIOLATIONS_SQL)


def test_spec_batch_changes_match_sequential_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duck(data_dir)
    sequential_load(con, SPEC_STAGED_SQL, ["id", "col1"], SPEC_COLS)
    got = {r.batch_id: r for r in P.spec_batch_changes(spark, data_dir).collect()}
    for (b,) in con.execute("SELECT DISTINCT batch_no FROM spec_batches").fetchall():
        inserted, closed, open_after, keys = con.execute(f"""
            SELECT count(CASE WHEN batchid_in = {b} THEN 1 END),
                   count(CASE WHEN batchid_out = {b - 1} THEN 1 END),
                   count(CASE WHEN batchid_in <= {b} AND batchid_out >= {b} THEN 1 END),
                   count(DISTINCT CASE WHEN batchid_in <= {b} AND batchid_out >= {b} THEN (id, col1) END)
            FROM tgt""").fetchone()
        staged, quarantined = con.execute(f"""
            SELECT count(CASE WHEN id IS NOT NULL AND col1 IS NOT NULL AND coalesce(length(col2), 0) <= 64
                              AND coalesce(length(col3), 0) <= 64 THEN 1 END),
                   count(CASE WHEN NOT (id IS NOT NULL AND col1 IS NOT NULL AND coalesce(length(col2), 0) <= 64
                              AND coalesce(length(col3), 0) <= 64) THEN 1 END)
            FROM spec_batches WHERE batch_no = {b}""").fetchone()
        r = got[b]
        assert (r.staged, r.quarantined, r.inserted, r.closed, r.open_after, r.open_keys_after) == (
            staged, quarantined, inserted, closed, open_after, keys)
