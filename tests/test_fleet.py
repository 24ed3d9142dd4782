"""Assignments and shifts against brute force and reference SQL."""

import os
from collections import Counter
from datetime import datetime as dt
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from courierflow.operators.assignment import Rounds, nearest_pairs
from courierflow.operators.shifts import courier_shifts
from courierflow.plans import dispatch, fleet
from courierflow.plans.catalog import Delivery
from courierflow.plans.reference_sql_jobs import COURIER_SHIFTS


def every_pair_in_order(drivers, jobs):
    """Greedy pairs from the sorted list of all pairs."""
    pairs = sorted((float(np.sqrt((jx - x) ** 2 + (jy - y) ** 2)), j, d) for d, x, y in drivers for j, jx, jy in jobs)
    out, used = [], (set(), set())
    for distance, j, d in pairs:
        if j not in used[0] and d not in used[1]:
            used[0].add(j), used[1].add(d)
            out.append((d, j, distance))
    return out


@pytest.mark.parametrize("n_drivers,n_jobs,grid", [(0, 3, 5), (3, 0, 5), (1, 1, 5), (40, 25, 4), (25, 60, 4), (150, 150, 1000), (90, 300, 30)])
def test_pairs_equal_greedy_choice_from_all_pairs(n_drivers, n_jobs, grid):
    rng = np.random.default_rng(n_drivers + n_jobs)
    for _ in range(5):  # a coarse grid makes many equal distances and shared points
        drivers = [(int(i), *map(float, rng.integers(0, grid, 2))) for i in rng.permutation(n_drivers)]
        jobs = [(int(i), *map(float, rng.integers(0, grid, 2))) for i in rng.permutation(n_jobs)]
        if drivers:
            drivers[0] = (drivers[0][0], -1e6, 0.0)
        d, j = (np.array(x, dtype=float).reshape(len(x), 3) for x in (drivers, jobs))
        found = nearest_pairs(d[:, 0].astype(int), d[:, 1], d[:, 2], j[:, 0].astype(int), j[:, 1], j[:, 2])
        assert [(drivers[a][0], jobs[b][0], x) for a, b, x in found] == every_pair_in_order(drivers, jobs)


def test_rounds_include_the_start_and_exclude_the_end(spark):
    rounds = Rounds(dt(2025, 3, 3, 0, 10), dt(2025, 3, 3, 1, 0))
    spans = [(dt(2025, 3, 3, 0, 0), dt(2025, 3, 3, 0, 10)), (dt(2025, 3, 3, 0, 10), dt(2025, 3, 3, 0, 30)), (dt(2025, 3, 3, 0, 41), dt(2025, 3, 3, 3)), (None, dt(2025, 3, 4))]
    rows = spark.createDataFrame([(i, *s) for i, s in enumerate(spans)], "i int, a timestamp, b timestamp")
    found = rows.select("i", rounds.within(F.col("a"), F.col("b")).alias("t")).collect()
    assert sorted((r.i, r.t.minute) for r in found) == [(1, 10), (1, 20), (2, 0), (2, 50)]


def test_assignments_equal_single_moments(spark, data_root):
    """In chosen rounds, the couriers, jobs and pairs are those of the queries for one
    moment; in all rounds nobody is assigned twice."""
    root = os.path.join(data_root, "sf0.01")
    last = dt(2025, 4, 28)
    rows = fleet.dispatch_assignment(spark, root).collect()
    assert len({(r.round_time, r.driver_id) for r in rows}) == len({r.job_id for r in rows}) == len(rows) > 1000
    busiest = [t for t, _ in Counter(r.round_time for r in rows).most_common(2)]
    d = Delivery(spark, root)
    places = {r.restaurant_id: (r.x, r.y) for r in d.restaurant_places.where("x is not null").collect()}
    for moment in [*busiest, last]:
        idle = {r.driver_id for r in dispatch.idle_couriers(spark, root, moment).collect()}
        drivers = [(r.driver_id, r.x, r.y) for r in dispatch.courier_location_upsert(spark, root, moment).collect() if r.driver_id in idle]
        states = dispatch.job_state_fold(spark, root, moment).where("status_id = 1").where(F.col("create_time") > F.lit(moment - timedelta(minutes=10)))
        jobs = {r.job_id: r.restaurant_id for r in states.collect() if r.restaurant_id in places}
        want = every_pair_in_order(drivers, [(j, *places[r]) for j, r in jobs.items()])
        got = [(r.driver_id, r.job_id, r.distance) for r in rows if r.round_time == moment]
        assert sorted(got) == sorted(want) and len(got) == min(len(drivers), len(jobs))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shifts_equal_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = spark_rows(fleet.courier_shifts(spark, root))
    assert diff(got, duckdb_rows(root, COURIER_SHIFTS), list(got.columns)) is None


def test_shift_edges(spark):
    def at(minute, second=0):
        return dt(2025, 3, 3, 23, 0) + timedelta(minutes=minute, seconds=second)

    # Courier 1: a gap one second short of 20 minutes, then one of exactly 20.
    pings = [(1, 1, at(0)), (2, 1, at(19, 59)), (2, 1, at(19, 59)), (3, 1, at(39, 58)), (4, 1, at(59, 58)), (5, 2, at(5)), (6, 9, at(5))]
    states = [(1, 4, at(0)), (1, 4, at(39, 58)), (1, 4, at(39, 59)), (1, 4, at(30)), (1, 5, at(30)), (2, 4, at(5)), (2, 4, at(6)), (None, 4, at(5)), (1, 4, None)]
    found = courier_shifts(
        spark.createDataFrame(pings, "ping_id long, driver_id long, captured timestamp"),
        spark.createDataFrame([(1,), (2,), (2,), (3,)], "driver_id long"),
        spark.createDataFrame(states, "driver_id long, status_id int, end_time timestamp"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, at(0), at(39, 58), 2398, 3, 3), (1, at(59, 58), at(59, 58), 0, 1, 0), (2, at(5), at(5), 0, 1, 1),
    ]
