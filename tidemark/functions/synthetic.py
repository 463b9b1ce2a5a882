"""Synthetic values for any Spark type, each a function of a seed, a row number and the column's place.

So rows are the same for every number of partitions, and no task needs to know about another.
"""

from __future__ import annotations

from decimal import Decimal
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = {T.ByteType: 7, T.ShortType: 15, T.IntegerType: 31, T.LongType: 62}  # bits of values used


def _hash(row: Column, seed: int, place: str) -> Column:
    return F.xxhash64(F.lit(seed), row, F.lit(place))


def _text_limit(kind: T.DataType, max_len: int) -> int:
    return min(max_len, kind.length) if isinstance(kind, (T.CharType, T.VarcharType)) else max_len


def _text(row: Column, seed: int, place: str, max_len: int) -> Column:
    """One to ``max_len`` characters."""
    parts = [F.lower(F.hex(_hash(row, seed, f"{place}#{i}"))) for i in range((max_len + 15) // 16)]
    length = F.least(F.pmod(_hash(row, seed, f"{place}#"), F.lit(max(1, max_len))) + 1, F.lit(max_len))
    return F.substr(F.rpad(F.concat(*parts), max_len, "0"), F.lit(1), length.cast("int")) if parts else F.lit("")


def capacity(kind: T.DataType, max_len: int) -> int:
    """How many distinct keys ``numbered`` can give for a type; 0 for types that can't be keys."""
    if type(kind) in _WHOLE:
        return 1 << _WHOLE[type(kind)]
    if isinstance(kind, (T.StringType, T.CharType, T.VarcharType, T.BinaryType)):
        return 36 ** min(_text_limit(kind, max_len), 11)
    if isinstance(kind, T.DecimalType):
        return 10 ** min(kind.precision, 18)
    return {T.BooleanType: 2, T.FloatType: 1 << 24, T.DoubleType: 1 << 53, T.DateType: 2_900_000,
            T.TimestampType: 200_000_000_000, T.TimestampNTZType: 200_000_000_000}.get(type(kind), 0)


def numbered(kind: T.DataType, number: Column) -> Column:
    """A value for each whole number from 0 up to the type's capacity, no two alike."""
    if isinstance(kind, T.BooleanType):
        return number == 1
    if isinstance(kind, (T.StringType, T.CharType, T.VarcharType, T.BinaryType)):
        return F.conv(number.cast("string"), 10, 36).cast("binary" if isinstance(kind, T.BinaryType) else "string")
    if isinstance(kind, T.DecimalType):
        return (number.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-kind.scale))).cast(kind)
    if isinstance(kind, T.DateType):
        return F.date_add(F.lit("1970-01-01").cast("date"), number.cast("int"))
    if isinstance(kind, T.TimestampType):
        return F.timestamp_seconds(number)
    if isinstance(kind, T.TimestampNTZType):
        return F.timestamp_add("SECOND", number, F.lit("1970-01-01").cast("timestamp_ntz"))
    return number.cast(kind)


def value(kind: T.DataType, row: Column, seed: int, place: str, max_len: int) -> Column:
    """A non-NULL value of any type; fields and elements inside it are NULL only where the type allows it."""
    h = _hash(row, seed, place)
    if isinstance(kind, (T.StringType, T.CharType, T.VarcharType)):
        return _text(row, seed, place, _text_limit(kind, max_len))
    if isinstance(kind, T.BinaryType):
        return _text(row, seed, place, max_len).cast("binary")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return (F.pmod(h, F.lit(100_000_000)) / 100).cast(kind)
    if isinstance(kind, T.StructType):
        return F.struct(*[field(f, row, seed, f"{place}.{i}", max_len).alias(f.name) for i, f in enumerate(kind.fields)])
    if isinstance(kind, T.ArrayType):
        items = [value(kind.elementType, row, seed, f"{place}[{i}]", max_len) for i in range(3)]
        return F.slice(F.array(*items), F.lit(1), F.pmod(h, F.lit(4)).cast("int"))
    if isinstance(kind, T.MapType):
        return F.create_map(value(kind.keyType, row, seed, f"{place}.key", max_len),
                            value(kind.valueType, row, seed, f"{place}.value", max_len))
    room = capacity(kind, max_len)
    if not room:
        raise ValueError(f"no synthetic values for type {kind.simpleString()}")
    return numbered(kind, F.pmod(h, F.lit(min(room, 1_000_000_007))))


def field(f: T.StructField, row: Column, seed: int, place: str, max_len: int) -> Column:
    """A value of the field, NULL in about one row in twenty if the field is nullable."""
    made = value(f.dataType, row, seed, place, max_len)
    return F.when(F.pmod(_hash(row, seed, f"{place}?"), F.lit(20)) != 0, made) if f.nullable else made


def key_columns(kinds: list[T.DataType], row: Column, rows: int, seed: int, max_len: int) -> list[Column]:
    """Key columns that together differ in each of ``rows`` rows.

    Row numbers are shuffled by a one-to-one mapping and written as digits, one
    for each column, whose base is the number of values its type has.
    """
    factor = max(1, min(1 << 20, (1 << 62) // max(1, rows)))
    step = seed * 7919 % factor + 1
    while gcd(step, rows) > 1:
        step += 1
    number, left, columns = F.pmod(row * F.lit(step) + F.lit(seed % max(1, rows)), F.lit(max(1, rows))), rows, []
    for i, kind in enumerate(kinds):
        room = capacity(kind, max_len)
        if left > 1 and room:
            columns.append(numbered(kind, F.pmod(number, F.lit(room))))
            number, left = F.floor(number / F.lit(room)) if left > room else number, -(-left // room)
        else:
            columns.append(value(kind, row, seed, f"key{i}", max_len))
    if left > 1 and kinds:
        raise ValueError(f"{rows} distinct keys do not fit into {', '.join(k.simpleString() for k in kinds)}")
    return columns
