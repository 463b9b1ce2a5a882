"""The spec-driven load: ``l1s2d2`` batches merged into a table keyed on ``(id, col1)``.

The schema and key come from the workload's shorthand spec.  Rows that break
the target's declared constraints (NULL key columns, strings over the spec's
length) are quarantined and not staged; a batch left empty still takes its
id.  The digest covers ``id, col1 .. col5`` as staged; doubles are stored as
``decimal(30,4)`` rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.digest import row_digest
from tidemark.functions.spec import Spec, parse_spec
from tidemark.operators.mapping import conform
from tidemark.operators.versioning import (
    batch_changes,
    changed_rows,
    current_rows,
    new_rows,
    replay_versions,
)
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.tables import read_table
from tidemark.workspace import new_folder

SPEC = "l1s2d2"
SPEC_KEYS = 1
SPEC_MAX_LENGTH = 64
TABLE_NAME = "SPEC_L1S2D2_CSV_PYTHON"


def load_spec() -> Spec:
    return parse_spec(SPEC, SPEC_KEYS, SPEC_MAX_LENGTH)


def stored_types(spec: Spec) -> dict[str, str]:
    """Stored type per column: doubles become ``decimal(30,4)``, longs stay ``bigint``."""
    return {f.name: "decimal(30,4)" for f in spec.schema.fields if isinstance(f.dataType, T.DoubleType)}


def rule_checks(spec: Spec) -> list[tuple[str, F.Column]]:
    """``(rule, violated)`` pairs: NOT NULL keys, then string length limits."""
    rules = [(f"null:{k}", F.col(k).isNull()) for k in spec.keys]
    rules += [(f"length:{f.name}", F.coalesce(F.length(f.name) > spec.max_str_len, F.lit(False)))
              for f in spec.schema.fields if isinstance(f.dataType, T.StringType)]
    return rules


def stage_spec_rows(rows: DataFrame, spec: Spec, batch_col: str = "batch_no",
                    out_col: str = "batch_seq") -> tuple[DataFrame, DataFrame]:
    """Split spec rows into staged rows (with ``out_col`` and digest) and quarantined rows."""
    columns = [f.name for f in spec.schema.fields]
    rules = rule_checks(spec)
    bad = F.lit(False)
    for _, violated in rules:
        bad = bad | violated
    reason = F.concat_ws(", ", *[F.when(v, F.lit(r)) for r, v in rules])
    base = rows.select(F.col(batch_col).cast("bigint").alias(out_col), *columns)
    staged = base.filter(~bad).withColumn(
        "message_digest", row_digest(spec.schema, columns))
    quarantined = base.filter(bad).withColumn("reason", reason)
    return conform(staged, stored_types(spec)), quarantined


def _spec_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spec_batches")


def spec_versions(spark: SparkSession, data_dir: str, batches: list[int] | None = None) -> DataFrame:
    """Final spec table after loading the batches (all by default) in ascending order."""
    spec = load_spec()
    rows = _spec_rows(spark, data_dir)
    if batches is not None:
        rows = rows.filter(F.col("batch_no").isin(batches))
    staged, _ = stage_spec_rows(rows, spec)
    return replay_versions(staged, spec.keys, "batch_seq").select(
        "batchid_in", "batchid_out", *[f.name for f in spec.schema.fields], "message_digest")


def load_spec_versioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Whole spec-driven load as a persisted job; returns the table afterwards."""
    spec = load_spec()
    rows = _spec_rows(spark, data_dir)
    table = VersionedTable(spark, target or new_folder(spark, "spec_versioned"), TABLE_NAME, spec.keys)
    batches = rows.select(F.col("batch_no").cast("bigint").alias("batch_seq")).distinct().withColumn(
        "source", F.lit(None).cast("string"))
    table.load(rows.withColumnRenamed("batch_no", "batch_seq"),
               lambda stage: stage_spec_rows(stage, spec, "batch_id", "batch_id"), batches)
    return table.read().select("batchid_in", "batchid_out", *[f.name for f in spec.schema.fields],
                               "message_digest")


def versioned_table_compaction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load each batch in a run of its own, as small daily loads do, then fold the commits into fewer files.

    Returns the table afterwards, which equals that of one load of all batches.
    """
    spec = load_spec()
    rows = _spec_rows(spark, data_dir)
    table = VersionedTable(spark, target or new_folder(spark, "spec_compacted"), TABLE_NAME, spec.keys)
    loaded = 0
    for number in [r.batch_no for r in rows.select("batch_no").distinct().orderBy("batch_no").collect()]:
        batch = rows.filter(F.col("batch_no") == number).withColumn("batch_seq", F.lit(number - loaded)).drop("batch_no")
        table.load(batch, lambda stage: stage_spec_rows(stage, spec, "batch_id", "batch_id"),
                   spark.createDataFrame([(number - loaded, None)], "batch_seq bigint, source string"))
        loaded = number
    table.compact()
    return table.read().select("batchid_in", "batchid_out", *[f.name for f in spec.schema.fields], "message_digest")


def spec_merge_two_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec table after loading batch 1 and then batch 2."""
    return spec_versions(spark, data_dir, [1, 2])


def _after_first_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Spec]:
    spec = load_spec()
    rows = _spec_rows(spark, data_dir)
    staged1, _ = stage_spec_rows(rows.filter(F.col("batch_no") == 1), spec)
    staged2, _ = stage_spec_rows(rows.filter(F.col("batch_no") == 2), spec)
    open1 = current_rows(replay_versions(staged1, spec.keys, "batch_seq"))
    return open1, staged2, spec


def spec_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows after batch 1 that batch 2 closes (equal key, different digest)."""
    open1, staged2, spec = _after_first_batch(spark, data_dir)
    return changed_rows(open1, staged2, spec.keys).select(
        "batchid_in", *[f.name for f in spec.schema.fields])


def spec_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged batch-2 rows that the load inserts as new versions."""
    open1, staged2, spec = _after_first_batch(spark, data_dir)
    still_open = open1.join(changed_rows(open1, staged2, spec.keys), 
                            [*spec.keys, "message_digest"], "left_anti")
    return new_rows(still_open, staged2, spec.keys).select(*[f.name for f in spec.schema.fields])


def spec_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows staged and quarantined, versions closed and inserted, open rows and keys."""
    spec = load_spec()
    rows = _spec_rows(spark, data_dir)
    staged, quarantined = stage_spec_rows(rows, spec)
    batches = rows.select(F.col("batch_no").cast("bigint").alias("batch_id")).distinct()
    stats = batch_changes(staged.withColumnRenamed("batch_seq", "batch_id"), spec.keys,
                          all_batches=batches)
    rejected = quarantined.groupBy(F.col("batch_seq").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("quarantined"))
    return stats.join(rejected, "batch_id", "left").select(
        "batch_id", "staged", F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        "closed", "inserted", "open_after", "open_keys_after")


def spec_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and rule: how many staged rows break the target's declared constraints."""
    spec = load_spec()
    rules = rule_checks(spec)
    cells = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), v.alias("bad")) for r, v in rules]))
    return (
        _spec_rows(spark, data_dir).select("batch_no", cells.alias("c"))
        .filter("c.bad")
        .groupBy("batch_no", F.col("c.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )


SPEC_CONSTRAINT_VIOLATIONS_SQL = """
SELECT batch_no, rule, count(*) AS violations FROM (
  SELECT batch_no, 'null:id' AS rule FROM spec_batches WHERE id IS NULL
  UNION ALL SELECT batch_no, 'null:col1' FROM spec_batches WHERE col1 IS NULL
  UNION ALL SELECT batch_no, 'length:col2' FROM spec_batches WHERE length(col2) > 64
  UNION ALL SELECT batch_no, 'length:col3' FROM spec_batches WHERE length(col3) > 64)
GROUP BY batch_no, rule
"""
