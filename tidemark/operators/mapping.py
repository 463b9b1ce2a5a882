"""Column mapping, type conformance and declared-constraint checks.

A mapping is a list of ``(source, source_type, target, target_type)`` tuples.
Applying it selects, orders and renames columns in one projection; a source
column the input lacks gives a typed NULL (this is how an empty digest column
is added).  Source names may contain spaces; they are quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Mapping = tuple[str, str, str, str]


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


# Text that is a number of its type; spaces around it are ignored.
_NUMBER_TEXT = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def _converted(col: Column, src_type: str, dst_type: str) -> Column:
    """``col`` in its target type; a value that does not fit becomes NULL."""
    if src_type == dst_type:
        return col
    if src_type == "string" and dst_type in _NUMBER_TEXT:
        text = F.trim(col)
        return F.when(text.rlike(_NUMBER_TEXT[dst_type]), text.try_cast(dst_type))
    return col.try_cast(dst_type)


def apply_mapping(df: DataFrame, mappings: list[Mapping], case_sensitive: bool = True,
                  keep: list[str] | tuple[str, ...] = (), lost: str | None = None) -> DataFrame:
    """Select, order and rename columns; columns neither listed nor in ``keep`` are dropped.

    A column whose declared type differs from its target type is converted;
    text becomes a number only if it is one, and a value that does not fit
    becomes NULL.  ``lost`` names a further column that lists, per row, the
    target names whose value was neither NULL nor empty text but became NULL.
    """
    present = {c if case_sensitive else c.lower(): c for c in df.columns}
    cols, losses = [], []
    for src, src_type, dst, dst_type in mappings:
        found = present.get(src if case_sensitive else src.lower())
        if found is None:
            cols.append(F.lit(None).cast(dst_type).alias(dst))
            continue
        col = _converted(_quoted(found), src_type, dst_type)
        cols.append(col.alias(dst))
        if src_type != dst_type:
            losses.append(F.when(col.isNull() & (_quoted(found).cast("string") != ""), F.lit(dst)))
    if lost is not None:
        cols.append(F.array_compact(F.array(*losses).cast("array<string>")).alias(lost))
    return df.select(*[_quoted(c) for c in keep], *cols)


def identity_mapping(schema: T.StructType) -> list[Mapping]:
    """A mapping that keeps every field of ``schema`` under its own name and type."""
    return [(f.name, f.dataType.simpleString(), f.name, f.dataType.simpleString()) for f in schema.fields]


def round_half_away(col: Column, scale: int, precision: int = 38) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as ``decimal(precision, scale)``."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def conform(df: DataFrame, stored_types: dict[str, str]) -> DataFrame:
    """Convert columns to their stored types.  Decimals round half away from zero."""
    cols = []
    for name in df.columns:
        kind = stored_types.get(name)
        col = _quoted(name)
        if kind is None:
            cols.append(col)
        elif kind.startswith("decimal"):
            precision, scale = (int(x) for x in kind[kind.index("(") + 1:-1].split(","))
            cols.append(round_half_away(col.cast("double") if not _is_exact(df, name) else col,
                                        scale, precision).alias(name))
        else:
            cols.append(col.cast(kind).alias(name))
    return df.select(*cols)


def _is_exact(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.DecimalType))


def length_violations(df: DataFrame, limits: dict[str, int], id_cols: list[str],
                      rename: dict[str, str] | None = None) -> DataFrame:
    """One row per row and text column longer than its declared limit (in characters).

    Columns: the id columns, ``column_name`` (renamed through ``rename``),
    ``value_length`` and ``max_length``.
    """
    rename = rename or {}
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(rename.get(c, c)).alias("column_name"),
            F.length(_quoted(c)).alias("value_length"),
            F.lit(n).alias("max_length"),
        )
        for c, n in limits.items()
    ])).alias("cell")
    return (
        df.select(*id_cols, cells)
        .filter(F.col("cell.value_length") > F.col("cell.max_length"))
        .select(*id_cols, "cell.column_name", "cell.value_length", "cell.max_length")
    )


def too_long(limits: dict[str, int]) -> Column:
    """True when any text column exceeds its declared limit."""
    checks = [F.coalesce(F.length(_quoted(c)) > n, F.lit(False)) for c, n in limits.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
