"""The set-based merge against the row-at-a-time rules, on hand-made batches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.digest import row_digest
from tidemark.operators.versioning import OPEN, batch_changes, replay_versions

SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("k", T.LongType()),
    T.StructField("v", T.StringType()),
])

# Batches of the golden merge: unchanged, changed, missing and new keys, a
# return to an earlier value, an empty batch, conflicting and identical
# duplicates, a NULL key, and a reload of the previous batch.
GOLDEN = [
    (1, 1, "a"), (1, 2, "b"), (1, 3, "c"),
    (2, 1, "a"), (2, 2, "z"), (2, 4, "d"),
    (3, 2, "b"),
    (5, 1, "a"), (5, 1, "x"), (5, 5, "e"), (5, 5, "e"), (5, None, "n"),
    (6, 1, "a"), (6, 1, "x"), (6, 5, "e"), (6, 5, "e"), (6, None, "n"),
]

GOLDEN_RESULT = sorted([
    (1, "a", 1, 4), (1, "a", 5, 5), (1, "x", 5, 5), (1, "a", 6, OPEN), (1, "x", 6, OPEN),
    (2, "b", 1, 1), (2, "z", 2, 2), (2, "b", 3, OPEN), (3, "c", 1, OPEN), (4, "d", 2, OPEN),
    (5, "e", 5, OPEN), (5, "e", 5, OPEN), (None, "n", 5, OPEN), (None, "n", 6, OPEN),
], key=repr)


def _staged(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("message_digest", row_digest(SCHEMA, ["k", "v"]))


def _rows(versions):
    return sorted(((r.k, r.v, r.batchid_in, r.batchid_out) for r in versions.collect()), key=repr)


def sequential_merge(rows):
    """The load rules applied one batch at a time, in plain Python."""
    table = []  # [k, v, in, out]
    for b in sorted({r[0] for r in rows}):
        stage = [(k, v) for bb, k, v in rows if bb == b]
        for row in table:
            if row[3] == OPEN and row[0] is not None and any(
                    k == row[0] and v != row[1] for k, v in stage):
                row[3] = b - 1
        still_open = [(r[0], r[1]) for r in table if r[3] == OPEN and r[0] is not None]
        table += [[k, v, b, OPEN] for k, v in stage if (k, v) not in still_open]
    return sorted((tuple(r) for r in table), key=repr)


def test_golden_merge(spark):
    versions = replay_versions(_staged(spark, GOLDEN), ["k"])
    assert _rows(versions) == GOLDEN_RESULT
    assert sequential_merge(GOLDEN) == GOLDEN_RESULT


def test_merge_matches_sequential_rules_on_random_batches(spark):
    rng = random.Random(7)
    rows = []
    for b in range(1, 9):
        for _ in range(rng.randint(0, 12)):
            k = rng.choice([1, 2, 3, 4, None])
            rows.append((b, k, rng.choice("abc")))
    assert _rows(replay_versions(_staged(spark, rows), ["k"])) == sequential_merge(rows)


def test_merge_onto_existing_open_rows(spark):
    first = [r for r in GOLDEN if r[0] <= 3]
    rest = [r for r in GOLDEN if r[0] > 3]
    v1 = replay_versions(_staged(spark, first), ["k"])
    history = v1.filter(F.col("batchid_out") != OPEN)
    current = v1.filter(F.col("batchid_out") == OPEN)
    v2 = replay_versions(_staged(spark, rest), ["k"], open_rows=current)
    assert _rows(history.unionByName(v2)) == GOLDEN_RESULT


def test_batch_changes_counts(spark):
    stats = {r.batch_id: r for r in batch_changes(_staged(spark, GOLDEN), ["k"]).collect()}
    assert (stats[2].closed, stats[2].inserted, stats[2].unchanged) == (1, 2, 1)
    assert (stats[3].closed, stats[3].inserted) == (1, 1)
    assert (stats[5].closed, stats[5].inserted) == (1, 5)
    assert (stats[6].closed, stats[6].inserted, stats[6].unchanged) == (2, 3, 2)
    assert stats[6].open_after == 9
    assert stats[6].open_keys_after == 5


def test_running_totals_across_buckets(spark):
    from tidemark.operators.versioning import running_totals
    rows = [(i, i % 5 - 1) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "batch_id long, v long")
    got = {r.batch_id: r.v_total for r in running_totals(df, "batch_id", ["v"], bucket_width=7).collect()}
    total = 0
    for i, v in rows:
        total += v
        assert got[i] == total
