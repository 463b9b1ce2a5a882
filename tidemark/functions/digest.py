"""Whole-row digests for change detection.

Two rows get the same digest exactly when all their values are equal.  Each
value is encoded as ``<byte length>:<text>`` and NULL as ``-``; the encodings
are concatenated in column order and hashed with SHA-256.  The length prefix
makes the encoding unambiguous, so ``('a', NULL)`` and ``(NULL, 'a')`` differ
and NULL differs from empty text.  Doubles are compared by value: negative
zero is folded into zero before printing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def encoded(col: Column, dtype: T.DataType) -> Column:
    text = _as_text(col, dtype)
    return F.when(col.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    )


def row_digest(schema: T.StructType, columns: list[str]) -> Column:
    """SHA-256 hex digest (64 lower-case characters) over ``columns`` in order."""
    types = {f.name: f.dataType for f in schema.fields}
    parts = [encoded(F.col(f"`{c}`"), types[c]) for c in columns]
    return F.sha2(F.concat(*parts), 256)
