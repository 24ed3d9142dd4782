"""Alerts for unclaimed jobs, from made-up streams that arrive in any order."""

import random
from datetime import datetime as dt
from datetime import timedelta
from decimal import Decimal

import pandas as pd
import pytest

from courierflow.operators.placement import AreaIndex
from courierflow.schemas import TABLES
from courierflow.streaming import alerts

START = dt(2025, 3, 3)
STREAMS = ("delivery_requests", "courier_claims", "job_events")


def at(minutes):
    return START + timedelta(minutes=minutes)


def request(i, minutes):
    return (i, "Shop@x.example ", at(minutes), at(minutes), "Road 1", "POINT (1 1)", None, None, "1", None, Decimal(1), False, 5, 1)


@pytest.fixture(scope="module")
def static(spark):
    shop = (7, "shop@x.example", "Shop", "Road", "POINT (1 1)", "1", True, START)
    courier = (3, "ann@x.example", "Ann", "A", "1", True, None, None, START)
    areas = spark.createDataFrame([], "area_id long, rings array<array<struct<x:double,y:double>>>, min_x double, min_y double, max_x double, max_y double")
    return spark.createDataFrame([shop], TABLES["restaurants"]), spark.createDataFrame([courier], TABLES["couriers"]), AreaIndex(areas)


def follow(spark, static, folder, slices, run_after):
    """Let slices of rows arrive, restart after some of them, and read the result."""
    landings = {name: str(folder / name) for name in STREAMS}
    for i, rows in enumerate(slices):
        for name in STREAMS:
            spark.createDataFrame(rows.get(name, []), TABLES[name]).coalesce(1).write.mode("append").parquet(landings[name])
        if i in run_after or i == len(slices) - 1:
            alerts.stream_unclaimed_jobs(spark, landings, *static, str(folder / "checkpoint"), str(folder / "sink"))
    places = spark.createDataFrame([(7, 4)], "restaurant_id long, area_id long")
    found = alerts.read_unclaimed_jobs(spark, str(folder / "sink"), places, at(10_000)).collect()
    assert all((r.restaurant_id, r.area_id, r.alert_time - r.create_time) == (7, 4, timedelta(minutes=10)) for r in found)
    return sorted(r.job_id for r in found), spark.read.parquet(str(folder / "sink"))


def test_alerts_are_raised_and_withdrawn(spark, static, tmp_path):
    claim = lambda i, job, minutes, email="ANN@x.example": (i, job, email, at(minutes))
    event = lambda i, job, status, minutes, override=False: (i, job, None, status, at(minutes), override)
    slices = [
        {"delivery_requests": [request(i, 0) for i in range(1, 9)] * 2, "courier_claims": [claim(1, 1, 10), claim(2, 2, 11), claim(3, 3, 5, "who@x.example"), claim(4, 50, 2)],
         "job_events": [event(1, 4, 5, 3), event(2, 5, 2, 3, True), event(3, 6, 3, 3)]},
        {"delivery_requests": [request(20, 60)], "courier_claims": [claim(9, 20, 61)], "job_events": [event(9, 20, 5, 62)]},
        {"delivery_requests": [request(21, 3000)], "courier_claims": [claim(11, 21, 3000)], "job_events": [event(10, 21, 5, 3001)]},
        # Days later: a claim on job 7 and the request of job 50 arrive.
        {"delivery_requests": [request(24, 3010), request(50, 1)], "courier_claims": [claim(10, 7, 9), claim(14, 24, 3010)], "job_events": [event(11, 21, 5, 3010)]},
        {"delivery_requests": [request(22, 9000)], "courier_claims": [claim(12, 22, 9000)], "job_events": [event(12, 22, 5, 9001)]},
        {"delivery_requests": [request(23, 9999)], "courier_claims": [claim(13, 8, 5)], "job_events": [event(13, 22, 3, 9002)]},  # more than three days late
    ]
    found, log = follow(spark, static, tmp_path, slices, {0, 1, 2, 3, 4})
    assert found == [2, 3, 6, 8]
    history = {}
    for r in log.orderBy("batch_id").collect():
        history.setdefault(r.job_id, []).append(r.status)
    assert history[7] == ["waiting", "raised", "settled"] and history[8] == ["waiting", "raised"] and history[1] == ["settled"] == history[50]
    assert history[23] == ["waiting"]


def test_order_and_batches_do_not_matter(spark, static, tmp_path):
    rng = random.Random(6)
    minutes = {i: rng.randint(0, 3000) for i in range(1, 80)}
    rows = [("delivery_requests", request(i, m)) for i, m in minutes.items()]
    rows += [("courier_claims", (i, i, "ann@x.example", at(m + rng.choice([-5, 0, 9, 10, 11, 40])))) for i, m in minutes.items() if i % 3]
    claims = {r[1]: r[3] for name, r in rows if name == "courier_claims"}
    want = sorted(i for i, m in minutes.items() if not (i in claims and at(m) <= claims[i] <= at(m + 10)))
    for n, slices in enumerate((1, 4)):
        rng.shuffle(rows)
        parts = [{name: [r for k, r in rows[i::slices] if k == name] for name in STREAMS} for i in range(slices)]
        parts[0]["job_events"] = [(1, 999, None, 3, at(2000), False)]
        assert follow(spark, static, tmp_path / str(n), parts, {1})[0] == want


class State:
    """State of one group between calls, with a clock set by the test."""

    exists, get, timer = False, None, None

    def __init__(self, now):
        self.now = now

    def getCurrentWatermarkMs(self):
        return self.now

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, timer):
        assert timer > self.now
        self.timer = timer


def test_one_call_follows_many_jobs():
    minute, day = 60_000, 86_400_000
    step, state = alerts._alert_step(10 * minute), State(0)

    def call(now, jobs=(), owner=None, time=0):
        state.now = now
        rows = pd.DataFrame({"job_id": pd.Series(jobs, dtype="int64"), "at": pd.to_datetime(pd.Series([time] * len(jobs), dtype="int64"), unit="ms"),
                             "restaurant_id": pd.Series([owner] * len(jobs), dtype="float64")})
        return {r.job_id: r.status for out in step((0,), iter([rows]), state) for r in out.itertuples()}

    assert call(0, range(1000), 7) == dict.fromkeys(range(1000), "waiting") and state.timer == 10 * minute + 1
    assert call(0, range(500), time=5 * minute) == dict.fromkeys(range(500), "settled")
    assert call(state.timer + 1) == dict.fromkeys(range(500, 1000), "raised")
    assert call(day, [600], time=minute) == {600: "settled"}
    assert call(4 * day) == {} and not state.exists
