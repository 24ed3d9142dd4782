"""Hourly series: gap filling, late merges, roll-ups, slices and CSV files."""

import os
from datetime import datetime as dt
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courierflow.operators import demand as demand_ops
from courierflow.sources import series_files, versions

JOBS = "job_id long, area_id long, pickup_time timestamp, received_at timestamp"


def _jobs(spark, rows):
    return spark.createDataFrame(rows, JOBS)


def _series(df):
    return sorted((r.area_id, r.start_hour, r.count_of_jobs) for r in df.collect())


def test_gap_fill_between_first_and_last_hour(spark):
    day = dt(2025, 4, 1)
    rows = [
        (1, 1, day.replace(hour=10, minute=5), day),
        (2, 1, day.replace(hour=10, minute=59, second=59), day),
        (3, 1, day.replace(hour=13), day),
        (4, None, day.replace(hour=9), day),
    ]
    got = _series(demand_ops.hourly_demand(_jobs(spark, rows)))
    assert got == [(1, day.replace(hour=h), c) for h, c in ((10, 2), (11, 0), (12, 0), (13, 1))]


def test_late_batch_adds_earlier_and_later_hours(spark):
    day = dt(2025, 4, 1)
    stored = demand_ops.hourly_demand(
        _jobs(spark, [(1, 1, day.replace(hour=10, minute=5), day), (2, 1, day.replace(hour=10, minute=59), day),
                      (3, 1, day.replace(hour=13), day)])
    )
    batch = _jobs(spark, [(4, 1, day.replace(hour=8, minute=30), day), (5, 1, day.replace(hour=14, minute=10), day)])
    got = _series(demand_ops.merge_hourly_demand(stored, batch))
    want = [(1, day.replace(hour=h), c) for h, c in ((8, 1), (9, 0), (10, 2), (11, 0), (12, 0), (13, 1), (14, 1))]
    assert got == want


pickups = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 96), st.integers(0, 3599), st.booleans()), min_size=1, max_size=40
)


@settings(max_examples=8, deadline=None)
@given(pickups)
def test_merge_over_any_split_equals_one_build(spark, rows):
    base = dt(2025, 4, 1)
    jobs = [
        (i, a, base + timedelta(hours=h, seconds=s), base if early else base + timedelta(days=1))
        for i, (a, h, s, early) in enumerate(rows)
    ]
    df = _jobs(spark, jobs)
    whole = _series(demand_ops.hourly_demand(df))
    cut = base + timedelta(hours=12)
    stored = demand_ops.hourly_demand(df.filter(F.col("received_at") <= F.lit(cut)))
    merged = demand_ops.merge_hourly_demand(stored, df.filter(F.col("received_at") > F.lit(cut)))
    assert _series(merged) == whole
    assert sum(c for _, _, c in whole) == len(jobs)
    for every in ("hour", "day", "week", "month"):
        rolled = demand_ops.resample_series(demand_ops.hourly_demand(df), every)
        assert rolled.agg(F.sum("count_of_jobs")).first()[0] == len(jobs)


def test_training_slice_keeps_earliest_hours_in_order(spark):
    base = dt(2025, 1, 1)
    hours = [(1, base + timedelta(hours=h), h % 5) for h in range(1200)]
    hours = hours[::-1]
    series = spark.createDataFrame(hours, "area_id long, start_hour timestamp, count_of_jobs long").repartition(7)
    out = demand_ops.training_slice(series, 1000).collect()
    assert len(out) == 1000
    assert max(r.start_hour for r in out) == base + timedelta(hours=999)
    assert all(r.start_hour == base + timedelta(hours=r.row_number - 1) for r in out)


def test_export_import_round_trip_in_both_layouts(spark, tmp_path):
    base = dt(2025, 4, 1)
    rows = [(a, base + timedelta(hours=h), (a * h) % 4) for a in (3, 17) for h in range(30)]
    series = spark.createDataFrame(rows, "area_id long, start_hour timestamp, count_of_jobs long")
    out = str(tmp_path / "export")
    written = {r.area_id: r.rows_written for r in series_files.export_series(series, out).collect()}
    assert written == {3: 30, 17: 30}
    version = versions.latest_version(spark, out)
    for area in (3, 17):
        files = [f for f in os.listdir(os.path.join(version, f"area_id={area}")) if f.endswith(".csv")]
        assert len(files) == 1
        lines = open(os.path.join(version, f"area_id={area}", files[0])).read().splitlines()
        assert lines[0] == "timestamp,numberOfDeliveries" and lines[1].startswith("2025-04-01 00:00:00,")
    assert sorted(map(tuple, series_files.import_series(spark, out).collect())) == sorted(rows)
    # a later export of one area replaces that area only
    series_files.export_series(series.filter("area_id = 3").withColumn("count_of_jobs", F.lit(9).cast("long")), out)
    again = sorted(map(tuple, series_files.import_series(spark, out).collect()))
    assert again == sorted([(a, t, 9 if a == 3 else c) for a, t, c in rows])
    legacy = tmp_path / "legacy" / "area_id=3"
    legacy.mkdir(parents=True)
    body = ["timestamp, numberOfDeliveries", "datetime, int", "T, "]
    body += [f"{(base + timedelta(hours=h)).strftime('%Y-%m-%d %H:%M:%S')}, {(3 * h) % 4}" for h in range(30)]
    body.append(body[-1])
    (legacy / "part-0.csv").write_text("\n".join(body) + "\n")
    got = sorted(map(tuple, series_files.import_series(spark, str(tmp_path / "legacy")).collect()))
    assert got == sorted(r for r in rows if r[0] == 3)
