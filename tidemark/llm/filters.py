"""A filter of fixed size that tells tasks which 64-bit codes a table surely lacks.

One bit per code: a code of the table is always found, another is found by chance.  Users
check what the filter lets through, so a full filter costs time and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 15  # bits in one value of Spark's bitmap functions


def code_filter(codes: DataFrame, column: str, bits: int = 27) -> np.ndarray:
    """Filter of ``2 ** bits`` bits over the non-NULL codes in ``column``; the driver receives just these bits."""
    place = F.pmod(F.col(column), F.lit(1 << bits)) + 1
    blocks = codes.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held")).collect()
    held = np.zeros((max(1, (1 << bits) // _BLOCK), _BLOCK // 8), np.uint8)
    for row in blocks:
        held[row.block - 1] = np.frombuffer(row.held, np.uint8)
    return held.ravel()


def may_hold(held: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the table may have each of the codes (64-bit integers, signed or not)."""
    place = codes.astype(np.uint64) & np.uint64(len(held) * 8 - 1)
    return (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
