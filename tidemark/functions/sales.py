"""The sales feed's record layout, its target names and stored types.

A landed sales record has 14 fields.  Their names as read use underscores;
the versioned table drops the underscores.  Amount columns are stored as
whole-number decimals (the warehouse target declares ``NUMBER(38,0)``), text
columns carry a declared maximum length.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 record fields in file order with their types as read.
SALES_FIELDS: list[tuple[str, str]] = [
    ("Region", "string"),
    ("Country", "string"),
    ("Item_Type", "string"),
    ("Sales_Channel", "string"),
    ("Order_Priority", "string"),
    ("Order_Date", "string"),
    ("Order_ID", "bigint"),
    ("Ship_Date", "string"),
    ("Units_Sold", "bigint"),
    ("Unit_Price", "double"),
    ("Unit_Cost", "double"),
    ("Total_Revenue", "double"),
    ("Total_Cost", "double"),
    ("Total_Profit", "double"),
]

SALES_COLUMNS: list[str] = [name for name, _ in SALES_FIELDS]
SALES_DDL: str = ", ".join(f"{name} {kind}" for name, kind in SALES_FIELDS)
SALES_TEXT_COLUMNS: list[str] = [n for n, k in SALES_FIELDS if k == "string"]
SALES_AMOUNT_COLUMNS: list[str] = [n for n, k in SALES_FIELDS if k == "double"]

# Columns that identify one landed line; rows equal in these are copies.
LINE_ID: list[str] = ["file_name", "line_no", "landed_at"]

# Declared maximum text lengths of the target table, in characters.
SALES_MAX_LENGTH: dict[str, int] = {
    "Region": 128,
    "Country": 128,
    "Item_Type": 64,
    "Sales_Channel": 128,
    "Order_Priority": 128,
    "Order_Date": 128,
    "Ship_Date": 128,
}

SALES_KEY = "OrderID"


def target_name(field: str) -> str:
    """Target column name of a record field: the name without underscores."""
    return field.replace("_", "")


def sales_schema() -> T.StructType:
    """The feed schema as a ``StructType`` (all fields nullable)."""
    kinds = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
    return T.StructType([T.StructField(n, kinds[k], True) for n, k in SALES_FIELDS])


def sales_schema_json() -> str:
    """The feed schema as a Spark JSON struct document."""
    return sales_schema().json()
