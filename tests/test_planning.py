"""The hotspot pass, its saved models, and the staffing plan."""

import os
import statistics
from datetime import datetime as dt
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from courierflow.operators import demand as demand_ops
from courierflow.operators import delivery_times, seasonal
from courierflow.plans import demand, dispatch, planning
from courierflow.operators.zone_candidates import busy_patches
from courierflow.plans.catalog import DISPATCH
from courierflow.plans.reference_sql_jobs import ZONES_TO_OPEN
from courierflow.schemas import SERIES
from courierflow.sources.ledger import Ledger


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_models_hold_the_weighted_mean_of_the_same_hour(spark):
    start, until = dt(2025, 3, 3), dt(2025, 3, 20, 5)
    counts = {start + timedelta(hours=h): (h * 7) % 11 for h in range(int((until - start).total_seconds() // 3600))}
    table = spark.createDataFrame([(1, h, c) for h, c in counts.items()] + [(2, until - timedelta(hours=1), 3)], SERIES)
    want = {}
    for ahead in range(168):
        hour = until + timedelta(hours=ahead)
        past = [(0.75**w, counts[hour - timedelta(weeks=w + 1)]) for w in range(4) if hour - timedelta(weeks=w + 1) in counts]
        want[1, hour] = sum(k * c for k, c in past) / sum(k for k, _ in past)
        want[2, hour] = 3.0
    whole = seasonal.learn(None, seasonal.first_changes(table), until)
    assert {(r.area_id, r.start_hour): pytest.approx(r.expected) for r in seasonal.forecast(whole, until, 168).collect()} == want

    # Learned in three steps, with some hours corrected later, it is the same model.
    old, model = table.limit(0), None
    for cut in (dt(2025, 3, 4, 3), dt(2025, 3, 15), until):
        late = F.when((F.hour("start_hour") == 9) & F.lit(cut < until), 0).otherwise(F.col("count_of_jobs")).cast("long")
        new = table.where(F.col("start_hour") < F.lit(cut)).withColumn("count_of_jobs", late)
        model = seasonal.learn(model, seasonal.changes(new, old), cut)
        old = new
    assert {(r.area_id, r.start_hour): pytest.approx(r.expected) for r in seasonal.forecast(model, until, 168).collect()} == want


def test_quiet_areas_go_on_with_zeros(spark):
    counts = spark.createDataFrame([(1, dt(2025, 3, 3, 1), 2), (1, dt(2025, 3, 3, 3), 1), (1, dt(2025, 3, 3, 9), 5), (2, dt(2025, 3, 3, 6), 1), (3, dt(2025, 3, 3, 7), 1)], SERIES)
    found = rows(demand_ops.closed_series(counts, dt(2025, 3, 3, 7, 30)))
    assert [(a, h.hour, c) for a, h, c in found] == [(1, 1, 2), (1, 2, 0), (1, 3, 1), (1, 4, 0), (1, 5, 0), (1, 6, 0), (2, 6, 1)]


def test_resumed_hotspot_passes_equal_one_pass(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "hotspots")
    for as_of in (dt(2025, 4, 2, 12, 10), dt(2025, 4, 20), DISPATCH):
        resumed = planning.hotspot_refresh(spark, root, as_of, out)
    once = planning.hotspot_refresh(spark, root)
    assert rows(resumed) == rows(once) and once.columns == planning.HOTSPOT_COLUMNS
    with pytest.raises(ValueError, match="already in force"):
        planning.hotspot_refresh(spark, root, DISPATCH, out)

    received = demand.hourly_demand_build(spark, root)  # areas with closed hours, late requests included
    areas = {r[0] for r in rows(received.where(F.col("start_hour") < F.lit(DISPATCH)), "area_id")}
    assert {r[0] for r in rows(once, "area_id")} <= areas and once.where("predicted_value < 0 or start_hour != '2025-04-27 21:00:00'").count() == 0
    for name in ("pending_by_area", "couriers_by_area", "inbound_by_area"):
        counts = getattr(dispatch, name)(spark, root, DISPATCH)
        assert set(rows(once, *counts.columns)) <= set(rows(counts))
    assert planning.stored_forecasts(spark, out).select("start_hour").distinct().count() == 3


def test_a_stopped_pass_leaves_nothing(spark, data_root, tmp_path, monkeypatch):
    root, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "hotspots")
    planning.hotspot_refresh(spark, root, dt(2025, 4, 20), out)
    before = rows(planning.stored_forecasts(spark, out))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(Ledger, "commit", stop)
        planning.hotspot_refresh(spark, root, dt(2025, 4, 21), out)
    assert rows(planning.stored_forecasts(spark, out)) == before
    assert rows(planning.hotspot_refresh(spark, root, DISPATCH, out)) == rows(planning.hotspot_refresh(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_staffing_plan_beats_last_week(spark, data_root, folder):
    root, as_of = os.path.join(data_root, folder), dt(2025, 4, 21)
    plan = planning.weekly_staffing_plan(spark, root, as_of)
    series = {(r.area_id, r.start_hour): r.count_of_jobs for r in demand.hourly_demand_build(spark, root).collect()}
    found = plan.collect()
    areas = {r.area_id for r in found}
    assert len(found) == 168 * len(areas) == len({(r.area_id, r.start_hour) for r in found})
    assert all(r.expected_jobs >= 0 and r.couriers_needed >= 0 for r in found)
    ours = sum((r.expected_jobs - series.get((r.area_id, r.start_hour), 0)) ** 2 for r in found)
    week = timedelta(weeks=1)
    repeated = sum((series.get((r.area_id, r.start_hour - week), 0) - series.get((r.area_id, r.start_hour), 0)) ** 2 for r in found)
    assert ours < repeated


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_zone_candidates_equal_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = spark_rows(planning.new_zone_candidates(spark, root))
    assert len(got) and diff(got, duckdb_rows(root, ZONES_TO_OPEN), list(got.columns)) is None


def test_patches_join_at_edges_only(spark):
    cells = [(29, 5)] * 3 + [(30, 5)] * 2 + [(30, 6)] + [(31, 7)] * 6 + [(-1, -1)] * 6  # 0.29 / 0.01 isn't 29 in floating point
    points = spark.createDataFrame([(x / 100, y / 100) for x, y in cells] + [(None, 1.0)], "x double, y double")
    assert rows(busy_patches(points, min_share="0.05")) == [
        (1, 1, 6, -0.01, -0.01, 0.0, 0.0), (2, 3, 6, 0.29, 0.05, 0.31, 0.07), (3, 1, 6, 0.31, 0.07, 0.32, 0.08),
    ]
    assert [r[1] for r in rows(busy_patches(points, min_share="0.1"))] == [1, 1, 2]
    assert busy_patches(points.limit(0)).count() == 0
    with pytest.raises(ValueError):
        busy_patches(points, min_share="0")


def test_delivery_times_are_learned_from_early_rows(spark, tmp_path):
    """Made-up deliveries that take as long as quoted, plus two minutes."""
    start = dt(2025, 3, 3, 12)
    created = {i: start + timedelta(minutes=i) for i in range(200)}
    jobs = [(i, 1, t, t + timedelta(minutes=5), 1, 0.0, 1.0) for i, t in created.items()]
    quotes = [(i, i, 600 + 5 * i, "OK ", t + timedelta(seconds=60)) for i, t in created.items()]
    quotes += [(1000 + i, i, 9, "ok", t + timedelta(seconds=61)) for i, t in created.items()] + [(5000, 3, None, "ok", start)]
    claims = [(i, i, 5, t + timedelta(seconds=30 + i)) for i, t in created.items()] + [(900, 0, None, start), (901, 1, 5, start)]
    inputs = delivery_times.order_inputs(
        spark.createDataFrame(jobs, "job_id long, restaurant_id long, create_time timestamp, pickup_time timestamp, package_size int, dropoff_x double, dropoff_y double"),
        spark.createDataFrame(claims, "claim_id long, request_id long, driver_id long, claimed_at timestamp"),
        spark.createDataFrame(quotes, "quote_id long, request_id long, duration_s int, outcome string, quoted_at timestamp"),
        spark.createDataFrame([(1, 0.0, 0.0)], "restaurant_id long, x double, y double"),
    )
    found = {r.job_id: r for r in inputs.collect()}
    assert len(found) == 200 and all(r.quote_seconds == 600 + 5 * i and r.distance == 1 and r.lead_minutes == 5 for i, r in found.items())
    assert {i for i, r in found.items() if r.claimed} == set(range(31)) and found[0].claim_seconds == 30
    delivered = spark.createDataFrame([(i, 720 + 5 * i) for i in range(0, 200, 2)], "job_id long, seconds long")
    model = delivery_times.learn_durations(inputs, delivered, str(tmp_path / "model"))
    for m in (model, delivery_times.load_durations(spark, str(tmp_path / "model"))):
        assert all(abs(r.predicted_s / (720 + 5 * r.job_id) - 1) < 0.1 for r in delivery_times.predict_durations(m, inputs).collect())
    assert delivery_times.learn_durations(inputs, delivered.limit(0), str(tmp_path / "none")) is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_delivery_eta_is_no_worse_than_the_median(spark, data_root, folder):
    root, split = os.path.join(data_root, folder), dt(2025, 4, 21)
    found = planning.delivery_eta(spark, root).collect()
    states = dispatch.job_state_fold(spark, root).collect()
    assert sorted(r.job_id for r in found) == sorted(r.job_id for r in states if r.create_time >= split)
    seconds = {r.job_id: (r.end_time - r.create_time).total_seconds() for r in states if r.status_id == 4 and r.end_time}
    assert all(r.predicted_s > 0 and r.actual_s == seconds.get(r.job_id) for r in found)
    median = statistics.median(seconds[r.job_id] for r in states if r.job_id in seconds and r.end_time < split)
    scored = [r for r in found if r.actual_s is not None]
    assert sum(abs(r.predicted_s - r.actual_s) for r in scored) <= 1.05 * sum(abs(median - r.actual_s) for r in scored)
