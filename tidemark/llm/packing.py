"""Pack training examples into sequences by vector bin packing.

An example asks for tokens, a segment and loss-bearing tokens; a sequence has a
limit on each.  Every task keeps a bounded pool of pieces and fills one sequence
at a time with the piece whose demand has the largest dot product with what is
still free.  Where pieces may be cut, a sequence that no piece fits is filled up
with the front of the longest one, and what is left at a task's end goes into
sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import text_slices
from tidemark.llm.tokens import load_encoding, token_ids
from tidemark.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
          "sequence_id long, offset long, padded_length long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Packer:
    """Places pieces into sequences; ``pool`` bounds how many wait at a time."""

    def __init__(self, limits: Limits, cut: bool, first_sequence: int, pool: int = 1024):
        self.limits, self.cut, self.pool = limits, cut, pool
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[tuple] = []  # (doc_id, start, ids, loss_from, doc_tokens)
        self.sequence = first_sequence
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, loss_from: int = 0) -> None:
        """Take an example whose ids from position ``loss_from`` on bear loss."""
        size, start, most = len(ids), 0, min(self.limits.tokens, self.limits.loss_tokens)
        if not self.cut and (size > self.limits.tokens or size - loss_from > self.limits.loss_tokens):
            raise ValueError(f"example {doc_id} of {size} tokens exceeds a sequence and may not be cut")
        while self.cut and size - start >= most:
            self._close([(doc_id, start, ids[start:start + most], loss_from, size)], self.limits.tokens)
            start += most
        if start < size:
            self.waiting.append((doc_id, start, ids[start:], loss_from, size))
            if len(self.waiting) >= self.pool:
                self._fill(self.pool // 2)

    def finish(self) -> None:
        self._fill(0)

    @staticmethod
    def _loss(piece: tuple) -> int:
        _, start, ids, loss_from, _ = piece
        return max(0, start + len(ids) - max(start, loss_from))

    def _fill(self, keep: int) -> None:
        wants = np.array([(len(p[2]), 1, self._loss(p)) for p in self.waiting], float).reshape(-1, 3)
        alive = np.ones(len(wants), bool)
        while alive.sum() > keep:
            free, chosen = self.full.copy(), []
            while free[0] > 0 and free[1] > 0 and alive.any():
                fits = alive & (wants <= free).all(1)
                if fits.any():
                    best = int(np.where(fits, (wants / self.full) @ (free / self.full), -1).argmax())
                    alive[best] = False
                    chosen.append(self.waiting[best])
                    free -= wants[best]
                    continue
                best = int(np.where(alive, wants[:, 0], -1).argmax())
                part = int(min(free[0], free[2], wants[best, 0] - 1))
                if not self.cut or part < 1:
                    break
                doc_id, start, ids, loss_from, size = self.waiting[best]
                front = (doc_id, start, ids[:part], loss_from, size)
                chosen.append(front)
                free -= (part, 1, self._loss(front))
                self.waiting[best] = rest = (doc_id, start + part, ids[part:], loss_from, size)
                wants[best] = (len(rest[2]), 1, self._loss(rest))
            if self.cut and not alive.any():
                self._powers(chosen)
            else:
                self._close(chosen, self.limits.tokens)
        self.waiting = [p for p, a in zip(self.waiting, alive) if a]

    def _powers(self, pieces: list[tuple]) -> None:
        """Close the last pieces in sequences as long as the powers of two that sum up to them."""
        left = sum(len(p[2]) for p in pieces)
        if left == self.limits.tokens:
            return self._close(pieces, left)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            chosen = []
            while room:
                doc_id, start, ids, loss_from, total = pieces.pop(0)
                chosen.append((doc_id, start, ids[:room], loss_from, total))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], loss_from, total))
                room -= len(chosen[-1][2])
            self._close(chosen, size)
            left -= size

    def _close(self, pieces: list[tuple], padded: int) -> None:
        offset = 0
        for piece in pieces:
            doc_id, start, ids, _, size = piece
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), self._loss(piece), size,
                              self.sequence, offset, padded))
            offset += len(ids)
        self.sequence += 1


def pack_batches(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, packer: Packer, end: int,
                 schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces of all rows of ``batches`` (doc_id, text, loss_from), encoded a few megabytes of text at a time."""
    def placed() -> pa.RecordBatch:
        columns = zip(*packer.rows) if packer.rows else [[]] * len(schema)
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in text_slices(batches):
        ids, bounds = token_ids(batch.column("text"), encoding, end)
        for doc_id, first, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("loss_from").to_pylist(),
                                       bounds[:-1].tolist(), bounds[1:].tolist()):
            packer.add(doc_id, ids[a:b], min(max(first, 0), b - a))
        yield placed()
    packer.finish()
    yield placed()


def pack_documents(docs: DataFrame, ranks_path: str, limits: Limits = Limits(), end: int = 0,
                   loss_from: str | None = None) -> DataFrame:
    """Pieces of all documents with their place: see ``PIECES``; ``ids`` are little-endian 32-bit.

    Reads doc_id and text; NULL text is empty and leaves only the id ``end``, which closes
    every document.  Documents may be cut.  Tokens bear loss from the position in column
    ``loss_from`` on, such as the length of a prompt in tokens; without it, or where it is
    NULL, all do.  Sequence ids are unique
    and depend only on how the input is split; offsets run from 0 without gaps.  Nothing is
    shuffled and a task holds the ids of a few megabytes of text and its pool.
    """
    with open(ranks_path, encoding="ascii") as ranks:
        shared = docs.sparkSession.sparkContext.broadcast(ranks.read())  # a vocabulary: fixed size
    schema = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64())
                        for f in docs.sparkSession.createDataFrame([], PIECES).schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, True, TaskContext.get().partitionId() << 33)
        return pack_batches(batches, load_encoding(shared.value), packer, end, schema)

    first = F.coalesce(F.col(loss_from).cast("long"), F.lit(0)) if loss_from else F.lit(0)
    return docs.select("doc_id", F.col("text").cast("string"), first.alias("loss_from")).mapInArrow(pack, PIECES)


def packing_report(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where each document's tokens went, with a checksum of every piece's ids."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")
