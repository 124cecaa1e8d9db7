"""Whitening and clustering of embeddings against plain computations on all rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from questlog.llm import centroids, common, whitening


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few points: copies, ties, nulls, other lengths and non-finite entries."""
    random = np.random.default_rng(3)
    points = random.normal(0, 0.2, (7, 64))
    rows = [(k, (points[k % 7] + random.normal(0, 0.05, 64)).tolist()) for k in range(600)]
    rows += [(1000 + k, rows[0][1]) for k in range(200)] + [(5, rows[9][1])]
    odd = [None, [], [0.5] * 3, [None] * 64, [float("nan")] * 64, [0.1] * 63 + [float("inf")]]
    return rows, [(2000 + k, value) for k, value in enumerate(odd)]


SCHEMA = "vec_id long, embedding array<double>, x string, cluster string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)


def test_whitening_equals_numpy(spark, vectors, monkeypatch):
    monkeypatch.setattr(common, "FREQUENT_ROWS", 50)  # the repeated vector goes the way of frequent ones
    rows, odd = vectors
    result = whitening.whiten(frame(spark, rows + odd)).toPandas().sort_values(["vec_id", "component", "deviation"])
    x = np.floor(64 * np.array([value for _, value in rows])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    cov = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(result) == 16 * len(rows) and set(result.n) == {n}
    deviation = ((n * x - total) ** 2).sum(axis=1)
    assert sorted(result[result.component == 1].deviation) == sorted(deviation.tolist())
    expected = ((x - distinct.mean(axis=0)) @ axes) / np.sqrt(values)
    for k in range(0, 600, 50):
        if k != 5:
            own = result[result.vec_id == k]
            assert np.allclose(np.abs(own.whitened), np.abs(expected[k]), atol=1e-6)
            assert np.allclose(own.explained, values / np.trace(cov))
    assert result.identity_error.nunique() == 1 and result.identity_error.iloc[0] < 1e-9


def test_whitening_can_weigh_copies(spark, vectors):
    rows, _ = vectors
    result = whitening.whiten(frame(spark, rows), weigh_copies=True).where("component = 1").toPandas()
    assert set(result.n) == {len(rows)}
    assert abs(result.whitened.mean()) < 1e-9 and result.whitened.var(ddof=0) == pytest.approx(1)


def test_whitening_without_variance(spark):
    result = whitening.whiten(frame(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert [(row.whitened, row.deviation, row.identity_error) for row in result] == [(0, 0, 0)] * 4
    assert whitening.whiten(frame(spark, [(1, None)])).count() == 0


def plain_clusters(rows, k, rounds):
    x = np.floor(256 * np.array([value for _, value in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:k]].copy()
    for number in range(rounds + 1):
        distances = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if number < rounds:
            for c in range(len(centres)):
                if (own == c).any():
                    centres[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return own, distances.min(axis=1), centres


@pytest.mark.parametrize("k", [40, 5])
def test_clusters_equal_a_plain_computation(spark, vectors, k):
    rows, odd = vectors
    own, distance, centres = plain_clusters(rows, k, 5)
    result = centroids.cluster(frame(spark, rows + odd), k=k).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in result) == sorted(
        (rows[i][0], own[i], distance[i]) for i in range(len(rows)))
    for row in result:
        assert row.inertia == distance.sum() and row.cluster_inertia == distance[own == row.cluster].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_cells_decide_clear_cases_alone(spark, vectors):
    rows, _ = vectors
    x = np.floor(256 * np.array([value for _, value in rows])).astype(np.int64)
    stored = spark.createDataFrame([(k, own) for k, own in enumerate(x.tolist())], "vec_id long, x array<long>")
    low, high = centroids.cell_borders(stored)
    cells = np.stack([np.searchsorted(low[k][1:], x[:, k], side="right") for k in range(64)], axis=1)
    assert (low[np.arange(64), cells] <= x).all() and (x <= high[np.arange(64), cells]).all()
    nearest = centroids.Nearest(x[:7], low, high)
    hidden = np.full_like(x, 10 ** 6)  # full vectors that would give other answers if they were read
    assert (nearest.assign(hidden, cells) == ((x[:, None] - x[:7]) ** 2).sum(axis=2).argmin(axis=1)).mean() > 0.9


def test_few_or_no_vectors(spark, vectors):
    rows, odd = vectors
    assert centroids.cluster(frame(spark, odd)).count() == 0
    few = centroids.cluster(frame(spark, rows[:3]).withColumn("label", F.lit(1))).collect()
    assert len(few) == 3 and {row.distance for row in few} == {0}
