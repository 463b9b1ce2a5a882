"""Intermediate tables and arrow buffers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import materialize, new_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside remove their shuffle files when they end; no DataFrame run here may run again later."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


class Steps:
    """Tables that one computation writes for itself, so that the disk holds only what its next steps read.

    A step's shuffle files go once its table is written, and a table's rows once it is dropped.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``materialize``, without leaving shuffle files behind."""
        folder = new_folder(self._spark, name)
        with no_shuffle_files(self._spark):
            df.write.parquet(folder)
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._written.append((table, folder))
        return table

    def drop(self, table: DataFrame) -> None:
        """Empty a table that this object wrote and nothing reads any more."""
        folder = next(folder for written, folder in self._written if written is table)
        self._spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(folder)


def fold(key: str, folds: int) -> Column:
    """Stable fold number 0 .. folds-1 of a row, from the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a batch, end to end, and the offsets between them (NULL: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_ranges(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts with about ``size`` bytes of text (or one text), which bounds a task's arrays."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end - at
        at = end


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in the parts of ``text_ranges``."""
    for batch in batches:
        for at, rows in text_ranges(batch.column(column), size):
            yield batch.slice(at, rows)
