"""Exact nearest neighbours by a block matrix join with int8 tiles.

Queries and candidates are cut into blocks; each pair of blocks is one tile.  In
a tile, vectors rounded to int8 give all products at once, and the rounding
errors bound how far each distance can be off.  Only pairs whose least possible
distance does not exceed the query's k-th greatest possible one are recomputed in
double precision.  Every tile keeps its k nearest; bounded heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix, usable
from tidemark.sources.tables import read_table

FOUND = "query_id long, vec_id long, score double"


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, the scale of each, and the length of what rounding left out."""
    scale = np.abs(x).max(1, initial=0) / 127
    q = np.rint(x / np.where(scale > 0, scale, 1)[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(x - q * scale[:, None], axis=1)


def int8_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows; single precision holds the sum of 1024 of them without rounding."""
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        out += a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T
    return out


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, float, int]]:
    """(query id, distance, id) of the k nearest rows of a tile to each query, itself left out; ties to the smaller id."""
    q, q_scale, q_error = quantise(queries)
    v, v_scale, v_error = quantise(vectors)
    q_norm, v_norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    found = []
    for at in range(0, len(q), 256):
        part = slice(at, at + 256)
        dots = int8_products(q[part], v) * q_scale[part, None] * v_scale
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, and x' is at most |x| + |x - x'| long.
        slack = q_error[part, None] * v_norm + (q_norm + q_error)[part, None] * v_error
        squares = q_norm[part, None] ** 2 + v_norm ** 2
        slack = 2 * slack + 1e-9 * squares
        squares = squares - 2 * dots
        own = query_ids[part, None] == ids
        most = np.where(own, np.inf, squares + slack)
        bound = np.partition(most, k - 1, axis=1)[:, k - 1:k] if len(ids) > k else np.full((len(most), 1), np.inf)
        for row, keep in enumerate((squares - slack <= bound) & ~own):
            near = np.flatnonzero(keep)
            exact = np.sqrt(((vectors[near] - queries[at + row]) ** 2).sum(1))
            for j in np.lexsort((ids[near], exact))[:k]:
                found.append((int(query_ids[at + row]), float(exact[j]), int(ids[near[j]])))
    return found


def nearest(vectors: DataFrame, queries: Column, k: int = 10, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors to every row that ``queries`` selects.

    ``vectors`` has vec_id and embedding; vectors that are NULL, zero or hold NULL or non-finite
    components take no part, and vectors of different length are not compared.  Rows that share an
    id count once, the smallest.  Fewer than k candidates give all of them.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = rows.withColumn("size", F.size("embedding"))
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count(F.when(queries, 1)).alias("asked")).first()
    across, down = (max(1, -(-n // block_rows)) for n in (counts["all"], counts["asked"]))

    def blocks(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows with the number of their block, once for each block of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    tile = ["size", "column", "row"]

    def compare(asked: pa.Table, all_rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and all_rows.num_rows:
            found = tile_nearest(asked["vec_id"].to_numpy(), matrix(asked["embedding"]),
                                 all_rows["vec_id"].to_numpy(), matrix(all_rows["embedding"]), k)
        ids, scores, others = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})

    tiles = blocks(rows.where(queries), "row", down, "column", across).groupBy(*tile).cogroup(
        blocks(rows, "column", across, "row", down).groupBy(*tile)).applyInArrow(compare, FOUND)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A heap of at most k per query, the farthest on top."""
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in batch.itertuples(index=False):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (-score, -other))
                else:
                    heapq.heappushpop(heap, (-score, -other))
        merged = [(query, rank, -other, -score) for query, heap in heaps.items()
                  for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        yield pd.DataFrame(merged, columns=["query_id", "rank", "vec_id", "score"])

    return tiles.repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
