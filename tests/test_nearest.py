"""Exact k-nearest open jobs against a brute-force ranking."""

import math
import random

from courierflow.operators.nearest import nearest_open_jobs


def _brute(positions, jobs, k):
    out = {}
    for d, x, y in positions:
        ranked = sorted((math.sqrt((rx - x) * (rx - x) + (ry - y) * (ry - y)), j, r) for j, r, rx, ry in jobs)
        out[d] = [(i + 1, j, r) for i, (_, j, r) in enumerate(ranked[:k])]
    return out


def test_matches_brute_force_with_ties_clusters_and_far_points(spark):
    rng = random.Random(7)
    points = [(round(rng.uniform(0, 10), 3), round(rng.uniform(0, 10), 3)) for _ in range(25)]
    jobs = []
    for j in range(300):
        if j % 3 == 0:
            rx, ry = points[0]  # a busy kitchen holding many jobs at one point
        else:
            rx, ry = points[j % len(points)]
        jobs.append((j + 1, j % 40, rx, ry))
    positions = [(d, round(rng.uniform(-1, 11), 3), round(rng.uniform(-1, 11), 3)) for d in range(1, 60)]
    positions += [(100, 0.0, 0.0), (101, 500.0, -300.0), (102, points[0][0], points[0][1])]
    pos_df = spark.createDataFrame(positions, "driver_id long, x double, y double")
    job_df = spark.createDataFrame(jobs, "job_id long, restaurant_id long, rx double, ry double")
    for k in (1, 5):
        got = {}
        for r in nearest_open_jobs(pos_df, job_df, k).collect():
            got.setdefault(r.driver_id, []).append((r.rank, r.job_id, r.restaurant_id))
        assert {d: sorted(v) for d, v in got.items()} == _brute(positions, jobs, k)


def test_fewer_jobs_than_k_returns_all(spark):
    pos_df = spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 9.0)], "driver_id long, x double, y double")
    job_df = spark.createDataFrame([(5, 1, 1.0, 1.0), (6, 1, 2.0, 2.0)], "job_id long, restaurant_id long, rx double, ry double")
    got = sorted((r.driver_id, r.rank, r.job_id) for r in nearest_open_jobs(pos_df, job_df, 5).collect())
    assert got == [(1, 1, 5), (1, 2, 6), (2, 1, 6), (2, 2, 5)]
