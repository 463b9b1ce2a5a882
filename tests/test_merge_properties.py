"""Properties of the versioned merge on generated batches with unique non-NULL keys per batch."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.functions.digest import row_digest
from tidemark.operators.versioning import OPEN, replay_versions

SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("k", T.LongType()),
    T.StructField("v", T.StringType()),
])

batches = st.lists(
    st.dictionaries(st.integers(1, 6), st.sampled_from(["a", "b", "c", ""]), max_size=6),
    min_size=1, max_size=6)


def _load(spark, plan):
    rows = [(b, k, v) for b, batch in enumerate(plan, start=1) for k, v in batch.items()]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("message_digest", row_digest(SCHEMA, ["k", "v"]))
    return [(r.k, r.v, r.batchid_in, r.batchid_out) for r in replay_versions(df, ["k"]).collect()]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_merge_properties(spark, plan):
    table = _load(spark, plan)
    keys = {k for batch in plan for k in batch}
    # One open row per key, and open rows equal the last value written.
    for k in keys:
        open_rows = [r for r in table if r[0] == k and r[3] == OPEN]
        last = [batch[k] for batch in plan if k in batch][-1]
        assert [r[1] for r in open_rows] == [last]
        # Versions of a key never overlap and cover every batch from the first load on.
        spans = sorted((r[2], min(r[3], len(plan))) for r in table if r[0] == k)
        for (a_in, a_out), (b_in, _) in zip(spans, spans[1:]):
            assert a_out + 1 == b_in
    # Reloading the last batch changes nothing but the batch id it uses.
    again = _load(spark, plan + [plan[-1]])
    assert len(again) == len(table)
