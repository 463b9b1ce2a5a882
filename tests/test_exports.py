"""A copy of the current sales rows stays up to date through exports alone."""

from __future__ import annotations

from collections import Counter

from tidemark.operators.versioning import OPEN
from tidemark.plans.exports import changed_records, export_sales_changes


def test_records_that_differ(spark):
    # Made-up versions: 1 changed, 2 changed back, 3 new, 4 unchanged, 5 lost one of two records, NULL keys.
    rows = [(1, 3, 1, "a"), (4, OPEN, 1, "b"), (4, OPEN, 1, "b"), (1, 2, 2, "a"), (3, 3, 2, "b"), (4, OPEN, 2, "a"), (3, OPEN, 3, "a"),
            (1, OPEN, 4, "a"), (1, 4, 5, "a"), (1, OPEN, 5, "b"), (2, OPEN, None, "a"), (3, OPEN, None, "a"), (5, OPEN, None, "a")]
    versions = spark.createDataFrame(rows, "batchid_in long, batchid_out long, id long, value string")
    got = Counter(map(tuple, changed_records(versions, 2, "id").collect()))
    assert got == Counter({("changed", 1, "b"): 1, ("new", 3, "a"): 1, ("changed", 5, "b"): 1, ("new", None, "a"): 2})
