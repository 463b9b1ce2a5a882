"""Vector operators against brute force on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.nearest import nearest
from tidemark.llm.vector_graph import link_groups


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([centres, centres + rng.normal(scale=0.05, size=(40, 16)), centres[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 40 % 3) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1),
           (905, x[0].tolist(), None), (906, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), x.astype(float)


def test_nearest_in_blocks(table):
    frame, x = table
    got: dict[int, list] = {}
    for r in nearest(frame.where("vec_id < 900"), F.col("vec_id") % 10 == 0, k=7, block_rows=16).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, len(x), 10):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(x)), far)) if i != q][:7]
        assert [(k, v) for k, v, _ in sorted(got[q])] == list(enumerate(order, 1))
        assert np.allclose([s for _, _, s in sorted(got[q])], far[order])


def test_link_groups_in_shards(table):
    frame, x = table
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 40 % 3
    label[80:] = frame.where("vec_id BETWEEN 80 AND 84").orderBy("vec_id").toPandas()["label"]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_groups(frame, shard_rows=16).collect()}
    assert len(got) == len(x) + 7
    assert [got[i] for i in range(len(x))] == [(near[i].sum() - 1, np.flatnonzero(near[i]).min()) for i in range(len(x))]
    assert all(got[i] == (0, i) for i in range(900, 907))


def test_links_across_many_shards_of_a_label(spark):
    rng = np.random.default_rng(4)
    ball = rng.normal(size=8) + rng.normal(scale=0.25, size=(500, 8))  # near-copies that need many shards
    x = np.concatenate([ball, rng.normal(size=(500, 8))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    for centres in 4096, 3:  # many shards, and few that are split into blocks
        got = {r.vec_id: r.n_links for r in link_groups(frame, shard_rows=32, most_centres=centres).collect()}
        assert [got[i] for i in range(len(x))] == want.tolist()


def test_measured_reach_keeps_nearly_all_links(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1500, 64))
    near = np.concatenate([base[:700] + rng.normal(scale=s, size=(700, 64)) for s in (0.1, 0.25, 0.35)])  # planted near copies
    x = np.concatenate([base, near]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), i % 2) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    same = np.arange(len(x)) % 2
    want = ((unit @ unit.T >= 0.93) & (same[:, None] == same)).sum(1) - 1
    got = {r.vec_id: r.n_links for r in link_groups(frame, shard_rows=64).collect()}
    counts = np.array([got[i] for i in range(len(x))])
    assert want.sum() > 1500 and (counts <= want).all() and counts.sum() >= 0.99 * want.sum()
