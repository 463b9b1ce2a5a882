"""Batch-versioned tables (slowly changing dimension, type 2).

A versioned table holds every version of every row with two batch columns:
``batchid_in`` (the batch that inserted it) and ``batchid_out`` (the last batch
in which it was current; ``OPEN`` while it still is).  Loading batch ``B``:

1. open rows with a staged row of equal key and a *different* digest close at
   ``B - 1``;
2. each staged row with no open row of equal key and equal digest, judged
   after step 1, is inserted as ``(B, OPEN)``.

Keys compare with plain equality, so a NULL key never matches and is inserted
on every load.  Keys absent from a batch stay open; nothing is deleted.

Applying that rule batch after batch costs one full pass per batch.  This
module instead computes the outcome of any number of batches in one set-based
pass.  Per key, let ``D_i`` be the set of distinct digests staged by the i-th
batch touching the key.  By induction, the open rows after batch ``i`` always
have exactly the digests ``D_i``.  Hence batch ``i`` *keeps* the key's open
rows (inserting nothing) iff it stages a single digest that is in
``D_{i-1}``; otherwise it closes every open row and inserts all staged rows.
Whether a batch keeps is therefore a function of the previous touching batch
only, which window functions over (key, batch) express directly.

Only keys, batches and 64-bit codes of digests go through the windows.  What they
find, one row per key and batch, is joined to the staged rows, whose data columns
are never grouped: a hot key costs its windows one row per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = 999_999_999

_N = "_copies"
_B = "_batch"


def _keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _code(digest_col: str) -> Column:
    """Stands for a digest where digests of one key are compared: an eighth of its size."""
    return F.xxhash64(digest_col)


def _outcomes(touches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and batch of ``touches`` (keys, batch, code): whether the batch keeps the key's open rows, and what comes next.

    ``touches`` may repeat.  Rows without a key have no outcome: they are inserted and stay open.
    """
    by_key = Window.partitionBy(*keys).orderBy(_B)
    # "Later batches" as a growing frame over descending batch order: Spark
    # evaluates growing frames incrementally, whereas a frame running to
    # UNBOUNDED FOLLOWING is recomputed for every row (quadratic per key).
    after = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        touches.filter(_keys_present(keys) & F.col(_B).isNotNull())
        # Dealt before they are grouped: most batches touch a key once, so grouping first would save nothing.
        .repartition(*keys, _B).groupBy(*keys, _B).agg(F.collect_set("_code").alias("_codes"))
        .withColumn("_only", F.when(F.size("_codes") == 1, F.col("_codes")[0]))
        .withColumn("_first", F.lag(_B).over(by_key).isNull())
        .withColumn("_keep", F.coalesce(F.array_contains(F.lag("_codes").over(by_key), F.col("_only")), F.lit(False)))
        .drop("_codes")
        .withColumn("_next_batch", F.lead(_B).over(by_key))
        # A keeping batch stages one digest, so rows of that digest are the ones it keeps.
        .withColumn("_next_kept", F.lead(F.when(F.col("_keep"), F.col("_only"))).over(by_key))
        .withColumn("_next_insert", F.min(F.when(~F.col("_keep"), F.col(_B))).over(after))
        .select(*keys, _B, "_first", "_keep", "_next_batch", "_next_kept", "_next_insert")
    )


def _annotate(rows: DataFrame, keys: list[str], digest_col: str, touches: DataFrame) -> DataFrame:
    """Add to each of ``rows`` whether its batch keeps (``_keep``), comes first for its key, and when the row closes.

    Where ``rows`` are already dealt by key and batch, they stay where they are.
    """
    known = _keys_present(keys) & F.col(_B).isNotNull()
    closes = (
        F.when(F.col("_next_batch").isNull(), F.lit(OPEN))
        .when(F.col("_next_kept") == _code(digest_col), F.coalesce(F.col("_next_insert") - 1, F.lit(OPEN)))
        .otherwise(F.col("_next_batch") - 1)
    )
    merged = rows.filter(known).join(_outcomes(touches, keys), [*keys, _B]).select(
        *rows.columns, "_first", "_keep", closes.cast("bigint").alias("_out"))
    return merged.unionByName(rows.filter(~known).select(
        "*", F.lit(False).alias("_first"), F.lit(False).alias("_keep"), F.lit(OPEN).cast("bigint").alias("_out")))


def replay_versions(
    staged: DataFrame,
    keys: list[str],
    batch_col: str = "batch_id",
    digest_col: str = "message_digest",
    open_rows: DataFrame | None = None,
    touches: DataFrame | None = None,
) -> DataFrame:
    """Versions produced by loading every batch of ``staged`` in ascending batch order.

    ``staged`` has the batch column, the data columns (keys included) and the
    digest.  ``open_rows`` (optional) are the target's open rows before the
    first batch, with ``batchid_in``; they are returned with their final
    ``batchid_out``.  Closed history is never needed: it cannot change.
    ``touches`` (optional) are the keys, batches and digests of ``staged``, in
    any number of copies, for callers who can get them without its data columns.

    Returns ``batchid_in, batchid_out, <data columns>, <digest>`` with one row
    per version (identical copies kept).
    """
    data_cols = [c for c in staged.columns if c not in (batch_col, digest_col)]
    narrow = [*keys, _B, _code(digest_col).alias("_code")]
    rows = staged.select(F.col(batch_col).alias(_B), F.lit(None).cast("bigint").alias("_seed_in"), *data_cols, digest_col)
    seen = (staged if touches is None else touches).withColumn(_B, F.col(batch_col)).select(*narrow)
    if open_rows is not None:
        # Current open rows are a batch 0 that precedes every staged batch.
        seed = open_rows.select(F.lit(0).cast("bigint").alias(_B), F.col("batchid_in").alias("_seed_in"), *data_cols, digest_col)
        rows, seen = seed.unionByName(rows), seed.select(*narrow).unionByName(seen)
    return _annotate(rows, keys, digest_col, seen).filter(~F.col("_keep")).select(
        F.coalesce(F.col("_seed_in"), F.col(_B)).cast("bigint").alias("batchid_in"),
        F.col("_out").alias("batchid_out"),
        *data_cols,
        digest_col,
    )


def batch_changes(staged: DataFrame, keys: list[str], batch_col: str = "batch_id",
                  digest_col: str = "message_digest", all_batches: DataFrame | None = None) -> DataFrame:
    """Per batch of ``staged`` (loaded into an empty table): what the load did.

    Columns: ``batch_id, staged, closed, inserted, unchanged, open_after,
    open_keys_after``.  ``closed`` counts rows whose ``batchid_out`` became
    ``B - 1``; ``unchanged`` counts open rows whose key was staged and that
    stayed open; ``open_keys_after`` counts distinct non-NULL keys with an
    open row.  ``all_batches`` (column ``batch_id``) lists batches that may
    have staged nothing.  Everything is derived from the per-(key, batch, digest)
    triples, so the cost does not depend on how many batches there are.
    """
    # Equal digests mean equal values, so no other column is needed.
    triples = staged.groupBy(*keys, F.col(batch_col).alias(_B), digest_col).agg(F.count(F.lit(1)).alias(_N))
    annotated = _annotate(triples, keys, digest_col, triples.select(*keys, _B, _code(digest_col).alias("_code")))
    # Copies kept open by a keeping batch: those of the same digest at the
    # key's most recent inserting batch.
    annotated = annotated.withColumn(
        "_kept_copies",
        F.last(F.when(~F.col("_keep"), F.col(_N)), ignorenulls=True).over(
            Window.partitionBy(*keys, digest_col).orderBy(_B)
            .rowsBetween(Window.unboundedPreceding, -1)),
    )
    ins = F.when(~F.col("_keep"), F.col(_N)).otherwise(0)
    per_batch = annotated.groupBy(F.col(_B).alias("batch_id")).agg(
        F.sum(_N).alias("staged"),
        F.sum(ins).alias("inserted"),
        F.sum(F.when(F.col("_keep"), F.col("_kept_copies")).otherwise(0)).alias("unchanged"),
        F.count_distinct(F.when(F.col("_first"), F.struct(*keys))).alias("new_keys"),
    )
    per_close = (
        annotated.filter(~F.col("_keep") & (F.col("_out") != OPEN))
        .groupBy((F.col("_out") + 1).alias("batch_id"))
        .agg(F.sum(F.col(_N)).alias("closed"))
    )
    if all_batches is not None:
        per_batch = all_batches.select(F.col("batch_id").cast("bigint")).distinct().join(
            per_batch, "batch_id", "left")
    joined = (
        per_batch.join(per_close, "batch_id", "left")
        .fillna(0, ["staged", "inserted", "unchanged", "new_keys", "closed"])
    )
    totals = running_totals(joined.withColumn("_net", F.col("inserted") - F.col("closed")), "batch_id",
                            ["_net", "new_keys"])
    return totals.select(
        "batch_id",
        F.col("staged").cast("bigint").alias("staged"),
        F.col("closed").cast("bigint").alias("closed"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("unchanged").cast("bigint").alias("unchanged"),
        F.col("_net_total").cast("bigint").alias("open_after"),
        F.col("new_keys_total").cast("bigint").alias("open_keys_after"),
    )


def running_totals(df: DataFrame, order_col: str, cols: list[str], bucket_width: int = 4096) -> DataFrame:
    """Add ``<col>_total``: the sum of ``col`` over rows with ``order_col`` up to this row's.

    ``order_col`` is an integer sequence (batch ids).  Rows are cut into
    buckets of ``bucket_width`` consecutive ids; each bucket is summed on its
    own and offset by the totals of the buckets before it (one row per
    bucket), so no single task sees the whole sequence.
    """
    bucket = F.floor(F.col(order_col) / bucket_width)
    with_bucket = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = with_bucket.groupBy("_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in cols]).select(
        "_bucket", *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = with_bucket.join(offsets, "_bucket")
    for c in cols:
        out = out.withColumn(f"{c}_total", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_bucket", *[f"_o_{c}" for c in cols])


def current_rows(versions: DataFrame) -> DataFrame:
    """The open versions: what a reader sees as current."""
    return versions.filter(F.col("batchid_out") == OPEN)


def versions_as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """Rows that were current right after batch ``batch_id``."""
    return versions.filter((F.col("batchid_in") <= batch_id) & (F.col("batchid_out") >= batch_id))


def changed_rows(open_rows: DataFrame, stage: DataFrame, keys: list[str],
                 digest_col: str = "message_digest") -> DataFrame:
    """Open rows with a staged row of equal key and a different digest (one batch)."""
    cond = [open_rows[k] == stage[k] for k in keys] + [open_rows[digest_col] != stage[digest_col]]
    return open_rows.join(stage, reduce(lambda a, b: a & b, cond), "left_semi")


def new_rows(still_open: DataFrame, stage: DataFrame, keys: list[str],
             digest_col: str = "message_digest") -> DataFrame:
    """Staged rows with no open row of equal key and equal digest (one batch)."""
    cond = [stage[k] == still_open[k] for k in keys + [digest_col]]
    return stage.join(still_open, reduce(lambda a, b: a & b, cond), "left_anti")
