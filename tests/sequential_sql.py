"""Batch-by-batch loads in DuckDB with UPDATE and INSERT statements.

The straightforward way to apply the load rules: for each batch, close the
open rows that a staged row of equal key and different digest replaces, then
insert the staged rows that have no open row of equal key and digest.  Tests
compare the one-pass Spark merge with this.
"""

from __future__ import annotations

OPEN = 999999999


def digest_sql(columns: list[str]) -> str:
    parts = [f"coalesce(CAST(strlen(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR), '-')"
             for c in columns]
    return "md5(" + " || ".join(parts) + ")"


def sequential_load(con, staged_sql: str, keys: list[str], columns: list[str]) -> list[tuple]:
    """``staged_sql`` yields ``batch_id`` and ``columns``; returns the final table rows."""
    con.execute(f"CREATE OR REPLACE TEMP TABLE stg AS SELECT *, {digest_sql(columns)} AS dg FROM ({staged_sql})")
    cols = ", ".join(columns)
    con.execute(f"CREATE OR REPLACE TEMP TABLE tgt AS SELECT 0::BIGINT AS batchid_in, 0::BIGINT AS batchid_out, "
                f"{cols}, dg FROM stg WHERE false")
    key_eq = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    for (b,) in con.execute("SELECT DISTINCT batch_id FROM stg ORDER BY 1").fetchall():
        con.execute(f"""UPDATE tgt t SET batchid_out = {b - 1}
            WHERE batchid_out = {OPEN} AND EXISTS (
              SELECT 1 FROM stg s WHERE s.batch_id = {b} AND {key_eq} AND s.dg <> t.dg)""")
        con.execute(f"""INSERT INTO tgt SELECT {b}, {OPEN}, {cols}, dg FROM stg s
            WHERE s.batch_id = {b} AND NOT EXISTS (
              SELECT 1 FROM tgt t WHERE t.batchid_out = {OPEN} AND t.dg = s.dg AND {key_eq})""")
    return con.execute(f"SELECT batchid_in, batchid_out, {cols} FROM tgt").fetchall()
