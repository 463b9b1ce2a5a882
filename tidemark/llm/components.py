"""Connected components over links, by repeated contraction to the smallest neighbour."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def spanning_links(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """A subset of the links that connects the same nodes (union by smallest id, path halving)."""
    parent: dict[int, int] = {}
    kept = []
    for a, b in zip(left, right):
        x, y = parent.setdefault(a, a), parent.setdefault(b, b)
        while x != parent[x]:
            parent[x] = x = parent[parent[x]]
        while y != parent[y]:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(spanning_links(batch["a"].tolist(), batch["b"].tolist()), columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b longs): root is the smallest node it reaches.

    Links may repeat, point either way or join a node to itself; no links give no rows.
    Each round maps every node to its smallest neighbour and keeps only links between the
    images, so the graph shrinks geometrically.  Links that a batch makes redundant are
    dropped before any shuffle.
    """
    links = materialize(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
                        .mapInPandas(_thin, "a long, b long"), "links")
    roots = None
    while links.limit(1).count():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
            .select("node", F.least("node", "_near").alias("root")), "step")
        roots = step if roots is None else materialize(
            roots.join(step.select(F.col("node").alias("root"), F.col("root").alias("_next")), "root", "left")
            .select("node", F.coalesce("_next", "root").alias("root")), "roots")
        for end in ("a", "b"):
            links = links.join(step.select(F.col("node").alias(end), F.col("root").alias("_to")), end) \
                .withColumn(end, F.col("_to")).drop("_to")
        links = materialize(links.where("a != b").select("a", "b").mapInPandas(_thin, "a long, b long").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
