"""Near-duplicate vectors through a robust-pruned flat graph built on overlapping cluster shards.

Sampled vectors act as cluster centres.  Every vector joins the shards of its two
nearest centres, each shard links its vectors into a pruned neighbour graph, and
the adjacency lists of a vector's shards are united.  Within its home shard, that
of the nearest centre, a vector is searched through the graph: greedily from the
shard's medoid and its own place, and on through every node in range.  A sample of
each search is checked against all vectors of the shard, and the search widens
until it misses nothing there.  Vectors of different home shards are compared pair
by pair where the border between the shards is near.  How near is measured: sampled
vectors are compared with all others of their label, and the distance is set so that
the links found that way are kept.  All similarities are computed in double precision
on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import materialize
from tidemark.llm.vectors import matrix, usable
from tidemark.sources.tables import read_table


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = matrix(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray, degree: int = 16, pool: int = 48, alpha: float = 1.2, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) of a flat graph over unit rows, in both directions.

    Each row starts from its nearest ``pool`` rows and as many random ones, takes the closest and
    drops every candidate that is ``alpha`` times closer to it than to the row, and so on.
    """
    n, rng = len(x), np.random.default_rng(seed)
    near = min(pool, n - 1)
    if near < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sources, targets = [], []
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        sims = x[rows] @ x.T
        sims[np.arange(len(rows)), rows] = -2
        chosen = np.concatenate([np.argpartition(-sims, near - 1, axis=1)[:, :near], rng.integers(0, n, (len(rows), near))], axis=1)
        far = 1 - np.take_along_axis(sims, chosen, 1)  # squared distance / 2
        order = np.argsort(far, axis=1, kind="stable")
        chosen, far = np.take_along_axis(chosen, order, 1), np.take_along_axis(far, order, 1)
        alive = far < 3
        vectors = x[chosen]
        for _ in range(degree):
            pick = alive.argmax(1)
            some = np.flatnonzero(alive[np.arange(len(rows)), pick])
            if not len(some):
                break
            sources.append(rows[some])
            targets.append(chosen[some, pick[some]])
            between = 1 - np.einsum("rcd,rd->rc", vectors[some], vectors[some, pick[some]])
            alive[some] &= alpha ** 2 * between > far[some]
            alive[some, pick[some]] = False
    a, b = np.concatenate(sources), np.concatenate(targets)
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    return pairs // n, pairs % n


def search_range(queries: np.ndarray, own: np.ndarray, x: np.ndarray, starts: np.ndarray, links: np.ndarray,
                 least: float, beam: int) -> np.ndarray:
    """Which rows each query is found to reach with similarity ``least`` or more (queries, rows).

    Starts at the medoid and at the query's own row (``own``, -1: none); expands the ``beam`` best
    rows seen so far and everything in range until nothing new comes up.  ``links`` of row i are
    those from ``starts[i]`` to ``starts[i + 1]``.
    """
    n, m = len(x), len(queries)
    medoid = int((x @ x.mean(0)).argmax())
    sims = np.full((m, n), -2.0)
    sims[:, medoid] = queries @ x[medoid]
    inside = np.flatnonzero(own >= 0)
    sims[inside, own[inside]] = 1.0
    done = np.zeros((m, n), bool)
    while True:
        level = np.partition(sims, n - beam, axis=1)[:, n - beam] if beam < n else np.full(m, -1.5)
        rows, nodes = np.nonzero((sims >= np.maximum(np.minimum(level, least), -1.5)[:, None]) & ~done)
        if not len(rows):
            return sims >= least
        done[rows, nodes] = True
        sizes = starts[nodes + 1] - starts[nodes]
        ends = np.cumsum(sizes)
        reached = links[np.repeat(starts[nodes] - ends + sizes, sizes) + np.arange(ends[-1])]
        fresh = np.repeat(rows, sizes) * n + reached
        fresh = np.unique(fresh[sims.ravel()[fresh] < -1.5])
        for at in range(0, len(fresh), 500_000):
            r, c = np.divmod(fresh[at:at + 500_000], n)
            sims[r, c] = np.einsum("ij,ij->i", queries[r], x[c])


def audited_search(queries: np.ndarray, own: np.ndarray, x: np.ndarray, starts: np.ndarray, links: np.ndarray,
                   least: float, beam: int = 16, audited: int = 64) -> np.ndarray:
    """``search_range`` with a beam that doubles until a sample of the queries misses nothing."""
    sample = np.linspace(0, len(queries) - 1, min(audited, len(queries))).astype(int)
    true = queries[sample] @ x.T >= least
    while beam < len(x) and (true & ~search_range(queries[sample], own[sample], x, starts, links, least, beam)).any():
        beam *= 2
    return np.concatenate([search_range(queries[at:at + 256], own[at:at + 256], x, starts, links, least, min(beam, len(x)))
                           for at in range(0, len(queries), 256)])


def least_reached(hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (ids ``left``) and each column (ids ``right``) reaches through ``hits``."""
    left, right, none = left.copy(), right.copy(), np.iinfo(np.int64).max
    rows, cols = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
    hits = hits[np.ix_(rows, cols)]
    before = None
    while len(rows) and before != (before := (left.sum(), right.sum())):
        for at in range(0, len(rows), 256):
            some, part = rows[at:at + 256], hits[at:at + 256]
            left[some] = np.minimum(left[some], np.where(part, right[cols], none).min(1))
            right[cols] = np.minimum(right[cols], np.where(part, left[some][:, None], none).min(0))
    return left, right


def border_distance(x: np.ndarray, home: np.ndarray, other: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far unit rows are from the border between the shards of the centres ``home`` and ``other`` (0 if they are one)."""
    across = centres[home] - centres[other]
    width = np.linalg.norm(across, axis=-1)
    return np.maximum(np.einsum("...d,...d->...", x, across), 0) / np.where(width > 0, width, 1)


def link_distances(classes: DataFrame, centres: dict[tuple, np.ndarray], least: float, audited: int) -> np.ndarray:
    """Links of ``audited`` sampled vectors by the distance from a border at which they are found.

    Distances are in hundredths of the longest possible, that between two linked vectors.
    The sample is compared with all vectors of its label; only counts reach the driver.
    """
    sample: dict[tuple, list] = {}
    for r in classes.orderBy(F.xxhash64(F.lit(17), "id"), "id").limit(audited).select("label", "size", "id", "embedding").collect():
        sample.setdefault((r["label"], r["size"]), []).append((r["id"], r["embedding"]))
    longest = np.sqrt(2 - 2 * least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(101, np.int64)
        for batch in batches:
            keys = np.array([hash(k) for k in zip(batch["label"].to_pylist(), batch["size"].to_pylist())])
            for key, rows in sample.items():
                at = np.flatnonzero(keys == hash(key))
                if not len(at) or key not in centres:
                    continue
                c, x = centres[key], unit_rows(batch["embedding"].take(pa.array(at)))
                q = np.array([v for _, v in rows], float)
                q /= np.linalg.norm(q, axis=1, keepdims=True)
                i, j = np.nonzero((x @ q.T >= least) & (batch["id"].to_numpy()[at][:, None] != np.array([n for n, _ in rows])))
                a, b = (x @ c.T).argmax(1)[i], (q @ c.T).argmax(1)[j]
                far = np.maximum(border_distance(x[i], a, b, c), border_distance(q[j], b, a, c))
                found += np.bincount(np.minimum(np.ceil(100 * far / longest), 100).astype(int), minlength=101)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(101)), pa.array(found)], ["step", "links"])

    steps = classes.select("label", "size", "id", "embedding").mapInArrow(count, "step long, links long")
    links = np.zeros(101, np.int64)
    for r in steps.groupBy("step").agg(F.sum("links").alias("links")).collect():
        links[r["step"]] = r["links"]
    return links


def link_groups(vectors: DataFrame, least: float = 0.93, shard_rows: int = 2048, most_centres: int = 4096,
                recall: float = 0.999, audited: int = 512) -> DataFrame:
    """(vec_id, n_links, component_id): vectors of one label with cosine ``least`` or more are linked.

    ``vectors`` has vec_id, embedding and label.  Every row is returned; one without a label, or
    whose vector is NULL, zero or holds NULL or non-finite components, links with nothing.  Equal
    vectors stand as one in the graph and count as linked.  Larger clusters than ``shard_rows``
    are split into blocks.  Each pair of vectors meets in one place: the home block of both, or
    the pair of their home blocks.  Shards are compared as far apart as it takes to find the
    share ``recall`` of the links that ``audited`` sampled vectors have; with 1, wherever links
    are possible, which costs far more on large labels.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    fit = rows.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = materialize(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                          .withColumn("size", F.size("embedding")), "classes")
    wanted = min(most_centres, -(-classes.count() // shard_rows))
    drawn = classes.orderBy(F.xxhash64(F.lit(11), "id"), "id").limit(wanted).select("label", "size", "embedding").collect()
    centres: dict[tuple, list] = {}
    for r in drawn:  # at most most_centres vectors
        centres.setdefault((r["label"], r["size"]), []).append(r["embedding"])
    centres = {k: (lambda c: c / np.linalg.norm(c, axis=1, keepdims=True))(np.array(v, float)) for k, v in centres.items()}

    longest = np.sqrt(2 - 2 * least)
    part = 1.0
    if recall < 1 and wanted > 1:
        links = np.cumsum(link_distances(classes, centres, least, audited))
        part = float(np.searchsorted(links, recall * links[-1])) / 100 if links[-1] else 0.0

    def by_label(labels: pa.Array, embeddings: pa.Array, choose: Callable[[np.ndarray, np.ndarray], list[list[int]]]) -> pa.Array:
        """What ``choose`` makes of the similarities to the centres of a label, and these; centre 0 for labels without."""
        sizes = embeddings.value_lengths().to_pylist()
        found: list[list[int]] = [[0]] * len(labels)
        groups: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(labels.to_pylist(), sizes)):
            groups.setdefault(key, []).append(i)
        for key, at in groups.items():
            if key in centres:
                for i, some in zip(at, choose(unit_rows(embeddings.take(pa.array(at))) @ centres[key].T, centres[key])):
                    found[i] = some
        return pa.array(found, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def nearest_centres(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
        return by_label(labels, embeddings, lambda sims, _: np.argsort(-sims, axis=1, kind="stable")[:, :2].tolist())

    @F.arrow_udf("array<int>")
    def shards_in_reach(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
        """Home shards that are likely to hold a linked vector: those whose border is near."""
        def choose(sims: np.ndarray, c: np.ndarray) -> list[list[int]]:
            # A step between linked vectors, in any direction, seldom comes nearer to a border than three deviations.
            reach = longest * (1 if recall == 1 else min(1, max(part, 3 / np.sqrt(c.shape[1]))))
            home = sims.argmax(1)
            apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))[home]
            near = sims.max(1)[:, None] - sims <= reach * apart + 1e-7
            return [np.flatnonzero(row).tolist() for row in near]
        return by_label(labels, embeddings, choose)

    shard = ["label", "size", "centre"]
    members = materialize(classes.select("*", F.posexplode(nearest_centres("label", "embedding")).alias("nth", "centre")), "members")
    blocks = materialize(members.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / (2 * shard_rows)).cast("int").alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64(F.lit(13), "id"), F.col("blocks")).cast("int")

    def build(part: pa.Table) -> pa.Table:
        ids = part["id"].to_numpy()
        a, b = pruned_graph(unit_rows(part["embedding"]))
        return pa.table({"a": ids[a], "b": ids[b]})

    links = materialize(members.join(blocks, shard).withColumn("block", block).select(*shard, "block", "id", "embedding")
                        .groupBy(*shard, "block").applyInArrow(build, "a long, b long").distinct(), "adjacency")
    lists = links.groupBy(F.col("a").alias("id")).agg(F.collect_set("b").alias("near"))
    placed = members.join(blocks, shard).withColumn("block", block)

    def result(ids: np.ndarray, counts: np.ndarray, roots: np.ndarray) -> pa.Table:
        return pa.table({"id": ids, "n": counts.astype(np.int64), "other": pa.array(roots, mask=roots == ids)})

    def search(held: pa.Table) -> pa.Table:
        ids, order = held["id"].to_numpy(), np.argsort(held["id"].to_numpy())
        near = held["near"].combine_chunks().fill_null([])
        sources = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy(zero_copy_only=False))
        names = near.flatten().to_numpy(zero_copy_only=False)
        place = order[np.minimum(np.searchsorted(ids[order], names), len(ids) - 1)]
        known = ids[place] == names
        starts = np.append(0, np.cumsum(np.bincount(sources[known], minlength=len(ids))))
        own = np.flatnonzero(held["nth"].to_numpy() == 0)
        if not len(own):
            return result(ids[own], own, ids[own])
        x = unit_rows(held["embedding"])
        hits = audited_search(x[own], own, x, starts, place[known], least)[:, own]
        np.fill_diagonal(hits, False)
        return result(ids[own], hits @ held["copies"].to_numpy()[own], least_reached(hits, ids[own], ids[own])[0])

    def compare(pair: pa.Table) -> pa.Table:
        first = pair["first"].to_numpy()
        one, two = pair.filter(pa.array(first)), pair.filter(pa.array(~first))
        a, b = one["id"].to_numpy(), two["id"].to_numpy()
        if not len(a) or not len(b):
            return result(a[:0], a[:0], a[:0])
        x, y = unit_rows(one["embedding"]), unit_rows(two["embedding"])
        hits = np.concatenate([x[at:at + 512] @ y.T >= least for at in range(0, len(x), 512)])
        counts = np.append(hits @ two["copies"].to_numpy(), one["copies"].to_numpy() @ hits)
        ids, roots = np.append(a, b), np.concatenate(least_reached(hits, a, b))
        return result(ids[counts > 0], counts[counts > 0], roots[counts > 0])

    fields = "id long, n long, other long"
    cell = lambda centre, block: F.shiftleft(F.col(centre).cast("long"), 32) + F.col(block)
    abroad = (placed.where("nth = 0").select("label", "size", cell("centre", "block").alias("home"), "id", "embedding", "copies",
                                             F.explode(shards_in_reach("label", "embedding")).alias("centre"))
              .join(blocks, shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("away", cell("centre", "block")).where("home != away")
              .select("label", "size", F.least("home", "away").alias("low"), F.greatest("home", "away").alias("high"),
                      (F.col("home") < F.col("away")).alias("first"), "id", "embedding", "copies"))
    found = materialize(
        placed.join(lists, "id", "left").select(*shard, "block", "nth", "id", "embedding", "copies", "near")
        .groupBy(*shard, "block").applyInArrow(search, fields)
        .unionByName(abroad.groupBy("label", "size", "low", "high").applyInArrow(compare, fields)), "found")
    roots = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    settled = classes.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(
        roots.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    return fit.join(settled, ["label", "embedding"]).select("vec_id", "n_links", F.col("root").alias("component_id")).unionByName(
        rows.where(~(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and keeper of every embedding, compared within its label."""
    return link_groups(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
