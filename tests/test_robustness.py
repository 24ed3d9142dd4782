"""Inputs that once stopped a job or made it drop data."""

from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from courierflow.functions.wkt import polygon_rings, rings_valid
from courierflow.operators.jobs import event_code
from courierflow.sources.versions import read_latest, write_version
from courierflow.streaming.jobs import HOUR_MS, _closed_hours_step, _forecast_step


class State(SimpleNamespace):
    """A group's state in a stream, kept between calls."""

    exists = False
    watermark = 0

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark


def hours(*numbers, **columns):
    return pd.DataFrame({"start_hour": pd.to_datetime([n * HOUR_MS for n in numbers], unit="ms"), **columns})


def emitted(frames):
    return [(r.start_hour.value // 3_600_000_000_000, r[-1]) for f in frames for r in f.itertuples(index=False)]


def test_closed_hours_in_any_order():
    state = State()
    assert emitted(_closed_hours_step((1,), iter([hours(12, 10), hours(11, 12)]), state)) == []
    state.watermark = 13 * HOUR_MS
    assert emitted(_closed_hours_step((1,), iter([hours(16)]), state)) == [(10, 1), (11, 1), (12, 2)]
    state.watermark = 15 * HOUR_MS
    assert emitted(_closed_hours_step((1,), iter([hours(12)]), state)) == [(13, 0), (14, 0)]  # late: its hour is out
    state.watermark = 20 * HOUR_MS
    assert emitted(_closed_hours_step((1,), iter([]), state)) == [(15, 0), (16, 1), (17, 0), (18, 0), (19, 0)]


def test_every_closed_hour_gets_a_forecast():
    state = State()
    chunks = [hours(3, 1, count_of_jobs=[3, 1]), hours(2, 4, count_of_jobs=[2, 4])]
    assert emitted(_forecast_step((1,), iter(chunks), state)) == [(2, 1.0), (3, 1.5), (4, 2.0), (5, 2.5)]


def test_polygon_texts(spark):
    long_ring = ", ".join(f"{i} {i % 7}" for i in range(50_000)) + ", 0 0"
    texts = {
        "POLYGON((0 0, 1 0, 1 1, 0 0))": 4,
        "polygon\t(\n(0 0,\n 1\t0 ,1 1,\r\n0 0\n)\n)\n": 4,
        f"POLYGON(({long_ring}))": 50_001,
        "POLYGON((0 0, 1 0, 1 1, 0 0)(0 0, 1 0, 1 1, 0 0))": None,
        "POLYGON((0 0, 1 0, 1 x, 0 0))": None,
        "POLYGON((0 0, 1 0 2, 1 1, 0 0))": None,
        "POLYGON((0 0, 1 0, 1 1, 0 0)": None,
        "POLYGON()": None,
        "": None,
    }
    df = spark.createDataFrame(list(texts.items()), "t string, n int").withColumn("rings", polygon_rings(F.col("t")))
    for r in df.select("n", F.size(F.get("rings", F.lit(0))).alias("size"), rings_valid(F.col("rings")).alias("valid"), "rings").collect():
        assert (r.size, r.valid) == (r.n, True) if r.n else r.rings is None


def test_only_known_events_are_steps(spark):
    rows = [(0, False), (9, False), (7, False), (2, False), (3, False), (5, False), (2, True)]
    got = spark.createDataFrame(rows, "status_id int, is_override boolean").select(event_code().alias("c")).collect()
    assert [r.c for r in got] == [1, 1, 1, 1, 3, 5, 9]


def test_unfinished_version_is_passed_over(spark, tmp_path):
    base = str(tmp_path / "table")
    write_version(spark.range(3), base)
    (tmp_path / "table" / "version=99999999T000000000000-stopped").mkdir()
    assert read_latest(spark, base).count() == 3
