import hashlib
import math

import numpy as np
import pytest

from courierflow.llm import centroid_clusters as clusters
from courierflow.llm.whitening import pivoted_cholesky, principal_components, whiten


def table(spark, vectors, width="float"):
    return spark.createDataFrame(vectors, f"vec_id long, embedding array<{width}>, n string, cluster string")


def usable(vector):
    return bool(vector) and None not in vector and all(map(math.isfinite, vector))


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with groups, copies, and rows that can't be used. ``n`` and
    ``cluster`` are extra columns whose names operators use too."""
    rng = np.random.default_rng(2)
    groups = rng.normal(size=(11, 64))
    rows = [(i * 3, np.float32(groups[i % 11] + rng.normal(size=64) * 0.4).tolist()) for i in range(700)]
    rows += [(3, rows[1][1]), (None, rows[2][1]), (5000, [0.0] * 64)]
    rows += [(5001, None), (5002, [None] + [1.0] * 63), (5003, [math.nan] * 64), (5004, [math.inf] * 64), (5005, []), (5006, [1.0] * 63)]
    return [(i, v, "mine", "mine") for i, v in rows]


def test_components_of_known_matrices():
    rng = np.random.default_rng(4)
    for n, rank in ((1, 1), (2, 2), (7, 7), (24, 5), (64, 64)):
        basis = np.linalg.qr(rng.normal(size=(n, n)))[0][:, :rank]
        values = 10.0 ** -np.linspace(0, 9, rank)
        matrix = basis * values @ basis.T
        factor = pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-14)
        found, components = principal_components(matrix, 8)
        assert np.allclose(found, values[:8], rtol=1e-6)
        assert np.allclose(np.abs(np.sum(components * basis[:, :8].T, axis=1)), 1, atol=1e-6)
    assert principal_components(np.zeros((3, 3)), 8)[0].size == 0


def test_whitening_equals_a_direct_computation(spark, vectors):
    rows = [r for r in vectors if usable(r[1]) and len(r[1]) == 64]
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = np.abs((x - sums / n) @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1]))
    got = whiten(table(spark, vectors)).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    got = sorted(got, key=lambda r: key((r.vec_id, r.embedding)))
    order = sorted(range(n), key=lambda i: key(rows[i]))
    assert [r.vec_id for r in got] == [rows[i][0] for i in order]
    assert np.allclose(np.abs([r.whitened for r in got]), want[order], atol=1e-8)
    assert [r.deviation for r in got] == [int(((n * x[i] - sums) ** 2).sum()) for i in order]
    assert np.allclose(got[0].explained, values[:-9:-1] / values.sum()) and got[0].identity_error < 1e-10 and {r.n for r in got} == {n}


def test_whitening_of_few_equal_and_large_vectors(spark):
    def found(rows):
        return whiten(table(spark, [(i, v, None, None) for i, v in enumerate(rows)], "double")).orderBy("vec_id").collect()

    assert found([]) == [] and found([None, []]) == []
    assert [r.whitened for r in found([[1.0, 2.0]] * 3)] == [[], [], []]
    line = found([[1.0, 1.0], [3.0, 3.0]])
    assert [len(r.whitened) for r in line] == [1, 1] and math.isclose(abs(line[0].whitened[0]), 1)
    far = found([[1e8, 0.0], [-1e8, 0.0], [0.0, 1.0]])  # the squares don't fit into 64 bits
    assert [r.deviation is None for r in far] == [True, True, False] and far[2].deviation == (3 * 1024 - 1024) ** 2 and far[0].identity_error < 1e-9


def brute_force(rows, k, rounds):
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{'null' if rows[i][0] is None else rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]]
    for last in [False] * rounds + [True]:
        distance = clusters.squared_distances(x, centroids)
        cluster = distance.argmin(axis=1)
        if not last:
            centroids = np.array([x[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centroids[c] for c in range(len(centroids))])
    return cluster, distance.min(axis=1), centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_brute_force(spark, vectors, rounds):
    rows = [r for r in vectors if usable(r[1]) and len(r[1]) == 64]
    cluster, distance, centroids = brute_force(rows, 8, rounds)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(r[0], c, d, int(distance[cluster == c].sum()), int(distance.sum()), digests[c]) for r, c, d in zip(rows, cluster.tolist(), distance.tolist(), strict=True)]
    found = clusters.cluster_vectors(table(spark, vectors), rounds=rounds)
    got = found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_clusters_of_few_copied_and_no_vectors(spark):
    def found(rows):
        return clusters.cluster_vectors(table(spark, [(i, v, None, None) for i, v in enumerate(rows)], "double")).collect()

    assert found([]) == [] and found([None, [1.0]]) == []
    assert {(r.cluster, r.distance) for r in found([[1.0] * 64] * 20)} == {(0, 0)}
    assert sorted(r.cluster for r in found([[float(i)] * 64 for i in range(3)])) == [0, 1, 2]


def test_bounds_hold_and_spare_most_comparisons():
    rng = np.random.default_rng(8)
    for _ in range(300):
        centre, old = rng.normal(size=(2, 5)) * 10
        new = old + rng.normal(size=5) * rng.choice([0.1, 3, 20])
        radius = rng.uniform(0, 8)
        inside = rng.normal(size=(200, 5))
        inside = centre + inside / np.linalg.norm(inside, axis=1)[:, None] * radius * rng.choice([1, 0.5])
        gain = np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - new, axis=1)
        bound = clusters.approach(centre, radius, old, new)
        assert gain.max() <= bound + 1e-9 and bound <= np.linalg.norm(new - old) + 1e-9

    groups = rng.normal(size=(8, 16)) * 4000
    points = (groups[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 16)) * 900).astype(np.int64)
    centroids, cluster, bound, compared = points[:8], np.zeros(4000, np.int32), np.zeros(4000), []
    for _ in range(12):
        cluster, distance, bound, unsure = clusters.assign(points, centroids, cluster, bound)
        every = clusters.squared_distances(points, centroids)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
        compared.append(unsure.mean())
        moved = np.array([points[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centroids[c] for c in range(8)])
        radii = np.array([np.sqrt(distance[cluster == c].max(initial=0)) for c in range(8)])
        loosened = clusters.loosening(centroids.astype(float), moved.astype(float), radii)
        assert (loosened <= np.sqrt(((moved - centroids) ** 2).sum(axis=1)).max() + 1e-9).all()
        bound, centroids = bound - loosened[cluster], moved
    assert compared[0] == 1 and compared[-1] < 0.5
