"""Vector groups against brute force on made-up vectors with close groups."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from scorestar.llm import vector_dedup


def made_up_vectors(n=900):
    rng = np.random.default_rng(4)
    rows = [rng.normal(size=16) for _ in range(n)]
    for i in range(0, n, 9):
        rows += [rows[i] + rng.normal(size=16) * s for s in (0.05, 0.2, 0.35)]
    rows += [rows[5]] * 4 + [rows[7] * 3]
    return [[float(np.float32(x)) for x in r] for r in rows]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 300)
    rows = made_up_vectors()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, r) for i, r in enumerate(rows + odd)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.vector_groups(vectors).collect()}
    assert len(got) == len(rows) + len(odd)
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    true, found = near.sum(axis=1), np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.98 * true.sum()
    for i in range(len(rows), len(got)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[len(rows) - 2].component_id == 5 and got[len(rows) - 1].component_id == got[7].component_id


def test_no_link_is_lost_in_a_large_close_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 20)
    rng = np.random.default_rng(7)
    centre = rng.normal(size=32)
    rows = np.concatenate([centre + 0.3 * rng.normal(size=(1000, 32)), rng.normal(size=(2000, 32))]).astype(np.float32)
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.vector_groups(vectors).collect()}
    x = rows.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert true.sum() > 300_000
    assert [got[i].n_links for i in range(len(rows))] == true.tolist()
    assert {got[i].component_id for i in range(1000) if true[i]} == {int(np.flatnonzero(true)[0])}


def test_a_close_shard_needs_little_memory():
    n, rng = 1500, np.random.default_rng(3)
    rows = rng.normal(size=64) + 0.1 * rng.normal(size=(n, 64))
    shard = pa.table({
        "node": np.arange(n), "vector": pa.array(rows.tolist(), pa.list_(pa.float32())), "copies": np.ones(n, int),
        "shard": np.full(n, 9), "shards": [[9, 3 + i % 2, *range(20, 34)] for i in range(n)],
        "neighbours": [[(i + 1) % n, (i + 7) % n] for i in range(n)]})
    tracemalloc.start()
    found = vector_dedup.search_shard(0.9)(shard).to_pandas().groupby("node").links.sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == n // 2).all()  # the other half shares an earlier shard
    assert peak < 50_000_000


def test_recall_rests_on_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 20)
    rows = np.random.default_rng(9).normal(size=(1500, 64))
    lone = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    assert {(r.n_links, r.recall) for r in vector_dedup.vector_groups(lone).collect()} == {(0, None)}
    rows[1::300] = rows[::300] + 0.4 * rows[2::300]
    pairs = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    got = vector_dedup.vector_groups(pairs).where("n_links > 0").collect()
    assert sorted((r.vec_id, r.component_id, r.recall) for r in got) \
        == [(i + j, i, 1.0) for i in range(0, 1500, 300) for j in (0, 1)]


def test_each_vector_length_is_searched(spark):
    rows = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.1], [3.0]]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.vector_groups(vectors).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


def test_empty_table(spark):
    assert vector_dedup.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
