"""Reports and maintenance steps over a batch ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ledger as L
from tidemark.sources.tables import read_table
from tidemark.workspace import new_folder

# Time at which the example batch operations open or finish batches.
LEDGER_NOW = "2024-07-31 00:00:00"


def next_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch id the next load of each table gets."""
    return L.next_batch_ids(read_table(spark, data_dir, "batch_ledger"))


NEXT_BATCH_ID_SQL = """
SELECT tablename, max(batch_id) + 1 AS next_batch_id FROM batch_ledger GROUP BY tablename
"""


def begin_batch(spark: SparkSession, data_dir: str, now: str = LEDGER_NOW, ledger: str | None = None) -> DataFrame:
    """Open a new batch of every table: appends one row each to the stored ledger and returns them.

    ``ledger`` is the folder of the stored ledger; a missing one is created from
    the batches recorded so far.  Files written earlier are never touched.
    """
    ledger = ledger or new_folder(spark, "ledger")
    read_table(spark, data_dir, "batch_ledger").write.mode("ignore").parquet(ledger)
    opened = L.begin_batches(spark.read.parquet(ledger), now).checkpoint()
    opened.write.mode("append").parquet(ledger)
    return opened


BEGIN_BATCH_SQL = """
SELECT tablename, max(batch_id) + 1 AS batch_id, TIMESTAMP '2024-07-31 00:00:00' AS batch_ts,
       TIMESTAMP '2024-07-31 00:00:00' AS start_ts, CAST(NULL AS TIMESTAMP) AS end_ts,
       'INITIALIZED' AS batch_status
FROM batch_ledger GROUP BY tablename
"""


def finish_batch(spark: SparkSession, data_dir: str, now: str = LEDGER_NOW) -> DataFrame:
    """The whole ledger after closing each table's highest INITIALIZED batch."""
    return L.finish_batches(read_table(spark, data_dir, "batch_ledger"), now)


FINISH_BATCH_SQL = """
WITH m AS (SELECT tablename, max(batch_id) AS m FROM batch_ledger
           WHERE batch_status = 'INITIALIZED' GROUP BY tablename)
SELECT l.tablename, l.batch_id, l.batch_ts, l.start_ts,
       CASE WHEN l.batch_id = m.m THEN TIMESTAMP '2024-07-31 00:00:00' ELSE l.end_ts END AS end_ts,
       CASE WHEN l.batch_id = m.m THEN 'DONE' ELSE l.batch_status END AS batch_status
FROM batch_ledger l LEFT JOIN m USING (tablename)
"""


def last_done_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart point per table: highest finished batch and batches pending above it."""
    return L.last_done(read_table(spark, data_dir, "batch_ledger"))


LAST_DONE_BATCH_SQL = """
WITH t AS (SELECT tablename, max(CASE WHEN batch_status = 'DONE' THEN batch_id END) AS last_done
           FROM batch_ledger GROUP BY tablename),
b AS (SELECT tablename, batch_id, max(CASE WHEN batch_status = 'DONE' THEN 1 ELSE 0 END) AS d
      FROM batch_ledger GROUP BY tablename, batch_id)
SELECT t.tablename, t.last_done,
       (SELECT max(end_ts) FROM batch_ledger l WHERE l.tablename = t.tablename
          AND l.batch_id = t.last_done AND l.batch_status = 'DONE') AS done_end_ts,
       (SELECT count(*) FROM b WHERE b.tablename = t.tablename AND b.d = 0
          AND (t.last_done IS NULL OR b.batch_id > t.last_done)) AS pending
FROM t
"""


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches opened but never finished."""
    return L.unfinished(read_table(spark, data_dir, "batch_ledger"))


UNFINISHED_BATCHES_SQL = """
WITH b AS (SELECT tablename, batch_id,
                  max(CASE WHEN batch_status = 'INITIALIZED' THEN 1 ELSE 0 END) AS i,
                  max(CASE WHEN batch_status = 'DONE' THEN 1 ELSE 0 END) AS d,
                  min(start_ts) AS first_start_ts
           FROM batch_ledger GROUP BY tablename, batch_id)
SELECT tablename, batch_id, first_start_ts,
       coalesce((SELECT max(batch_id) FROM batch_ledger l WHERE l.tablename = b.tablename
                 AND l.batch_status = 'DONE') > batch_id, false) AS later_done
FROM b WHERE i = 1 AND d = 0
"""


def ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids taken by two loads of one table at once."""
    return L.conflicts(read_table(spark, data_dir, "batch_ledger"))


LEDGER_CONFLICTS_SQL = """
SELECT tablename, batch_id, count(DISTINCT batch_ts) AS timestamps, count(*) AS rows,
       sum(CASE WHEN batch_status = 'DONE' THEN 1 ELSE 0 END) AS done_rows
FROM batch_ledger GROUP BY tablename, batch_id HAVING count(DISTINCT batch_ts) > 1
"""


def batch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timing per table: finished batches, mean and longest duration, failures."""
    return L.durations(read_table(spark, data_dir, "batch_ledger"))


BATCH_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_ledger),
d AS (SELECT tablename, count(DISTINCT (batch_id, batch_ts)) AS done_batches,
             avg(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS avg_seconds,
             max(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS max_seconds
      FROM r WHERE batch_status = 'DONE' GROUP BY tablename),
f AS (SELECT tablename, sum(CASE WHEN d = 0 THEN 1 ELSE 0 END) AS failed
      FROM (SELECT tablename, batch_id, max(CASE WHEN batch_status = 'DONE' THEN 1 ELSE 0 END) AS d
            FROM r GROUP BY tablename, batch_id) GROUP BY tablename)
SELECT f.tablename, coalesce(d.done_batches, 0) AS done_batches, d.avg_seconds, d.max_seconds, f.failed
FROM f LEFT JOIN d USING (tablename)
"""


def stale_load_files(spark: SparkSession, data_dir: str, before: str = "2024-05-01 00:00:00") -> DataFrame:
    """Files that unfinished loads left behind and that can be deleted; loads begun from ``before`` on may still run."""
    files = L.load_files(read_table(spark, data_dir, "commit_files"))
    return L.stale_files(read_table(spark, data_dir, "batch_ledger"), files, before).select(
        "file_path", *L.LOAD, "row_kind", "row_count", "size_bytes", "in_ledger")


STALE_LOAD_FILES_SQL = """
SELECT DISTINCT f.file_path, f.tablename, f.batch_id, f.batch_ts, f.row_kind, f.row_count, f.size_bytes,
       EXISTS (SELECT 1 FROM batch_ledger b WHERE b.tablename = f.tablename AND b.batch_id = f.batch_id
               AND b.batch_ts = f.batch_ts) AS in_ledger
FROM commit_files f
WHERE f.batch_ts < TIMESTAMP '2024-05-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM batch_ledger b WHERE b.tablename = f.tablename AND b.batch_id = f.batch_id
                  AND b.batch_ts = f.batch_ts AND b.batch_status = 'DONE')
"""


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staged, inserted and closed per second of each finished load."""
    return L.throughput(read_table(spark, data_dir, "batch_ledger"),
                        L.load_files(read_table(spark, data_dir, "commit_files")))


LOAD_THROUGHPUT_SQL = """
WITH loads AS (SELECT tablename, batch_id, batch_ts, (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 1e6 AS seconds
               FROM batch_ledger WHERE batch_status = 'DONE' GROUP BY ALL),
files AS (SELECT DISTINCT file_path, tablename, batch_id, batch_ts, row_kind, row_count FROM commit_files),
sums AS (SELECT l.tablename, l.batch_id, l.batch_ts, any_value(l.seconds) AS seconds,
                CAST(coalesce(sum(row_count) FILTER (row_kind = 'staged'), 0) AS BIGINT) AS staged,
                CAST(coalesce(sum(row_count) FILTER (row_kind = 'inserted'), 0) AS BIGINT) AS inserted,
                CAST(coalesce(sum(row_count) FILTER (row_kind = 'closed'), 0) AS BIGINT) AS closed
         FROM loads l LEFT JOIN files USING (tablename, batch_id, batch_ts) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN seconds > 0 THEN staged / seconds END, CASE WHEN seconds > 0 THEN inserted / seconds END,
       CASE WHEN seconds > 0 THEN closed / seconds END
FROM sums
"""
