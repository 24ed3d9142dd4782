"""Coverage arithmetic, recency edges, grace minutes and stalled jobs."""

from datetime import datetime as dt
from decimal import Decimal

from courierflow.operators import areas as area_ops
from courierflow.operators import dispatch as dispatch_ops
from courierflow.operators import forecasts as forecast_ops
from courierflow.operators.placement import AreaIndex


def _coverage(spark, rows):
    current = spark.createDataFrame(
        [(a, dt(2025, 4, 1, 12), Decimal(str(f))) for a, f, *_ in rows],
        "area_id long, start_hour timestamp, predicted_value decimal(18,6)",
    )
    pending = spark.createDataFrame([(a, p) for a, _, p, _, _ in rows], "area_id long, jobs_pending long")
    drivers = spark.createDataFrame([(a, d) for a, _, _, d, _ in rows], "area_id long, drivers_in_area long")
    inbound = spark.createDataFrame([(a, i) for a, _, _, _, i in rows], "area_id long, drivers_soon_to_be_in_area long")
    cent = spark.createDataFrame([(a, 0.0, 0.0) for a, *_ in rows], "area_id long, centroid_x double, centroid_y double")
    poly = spark.createDataFrame([(a, "n", "POLYGON()") for a, *_ in rows], "area_id long, name string, area_wkt string")
    out = dispatch_ops.coverage_map(current, pending, drivers, inbound, cent, poly, 20, 0.8)
    return {r.area_id: r for r in out.collect()}


def test_coverage_need_rounding_and_share(spark):
    out = _coverage(spark, [(1, 30, 2, 5, 0), (2, 4.5, 0, 4, 1)])
    assert (out[1].rate_of_jobs, out[2].rate_of_jobs) == (10, 2)
    assert (out[1].amount_of_drivers_needed, out[2].amount_of_drivers_needed) == (8, -2)
    assert (out[1].running_total, out[2].running_total) == (8, 6)
    assert abs(out[1].coverage - 8 / 6) < 1e-12 and abs(out[2].coverage + 2 / 6) < 1e-12


def test_coverage_is_null_when_total_need_is_zero(spark):
    out = _coverage(spark, [(1, 0, 2, 0, 0), (2, 0, 0, 2, 1)])
    assert (out[1].amount_of_drivers_needed, out[2].amount_of_drivers_needed) == (2, -2)
    assert out[1].coverage is None and out[2].coverage is None


def test_recent_positions_are_strictly_inside_the_period(spark):
    areas = area_ops.accepted_areas(
        area_ops.ingest_areas(
            spark.createDataFrame(
                [(1, "sq", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))", None)],
                "area_id long, name string, polygon_wkt string, created_at timestamp",
            )
        )
    )
    as_of = dt(2025, 4, 1, 12, 0, 0)
    positions = spark.createDataFrame(
        [(1, 1.0, 1.0, dt(2025, 4, 1, 11, 40, 0)), (2, 2.0, 2.0, dt(2025, 4, 1, 11, 40, 1))],
        "driver_id long, x double, y double, captured timestamp",
    )
    out = dispatch_ops.couriers_by_area(positions, AreaIndex(areas), areas, as_of, 20).collect()
    assert [(r.area_id, r.drivers_in_area) for r in out] == [(1, 1)]


def test_forecast_in_force_uses_previous_hour_for_four_minutes(spark):
    stored = spark.createDataFrame(
        [(1, dt(2025, 4, 1, 11), Decimal("1.5")), (1, dt(2025, 4, 1, 12), Decimal("2.5"))],
        "area_id long, start_hour timestamp, predicted_value decimal(18,6)",
    )
    before = forecast_ops.current_forecasts(stored, dt(2025, 4, 1, 12, 3, 59)).first()
    after = forecast_ops.current_forecasts(stored, dt(2025, 4, 1, 12, 4, 0)).first()
    assert before.start_hour == dt(2025, 4, 1, 11) and after.start_hour == dt(2025, 4, 1, 12)


def test_stalled_jobs_per_state_limit(spark):
    as_of = dt(2025, 4, 1, 12)
    states = spark.createDataFrame(
        [
            (1, 1, dt(2025, 4, 1, 11, 58, 29), None, None),
            (2, 1, dt(2025, 4, 1, 11, 58, 30), None, None),
            (3, 2, dt(2025, 4, 1, 11), dt(2025, 4, 1, 11, 49), None),
            (4, 3, dt(2025, 4, 1, 11), dt(2025, 4, 1, 11), None),
            (5, 4, dt(2025, 4, 1, 11), dt(2025, 4, 1, 11), dt(2025, 4, 1, 11)),
        ],
        "job_id long, status_id int, create_time timestamp, start_time timestamp, payload_collected_time timestamp",
    )
    out = {r.job_id: r.overdue_seconds for r in dispatch_ops.stalled_jobs(states, as_of).collect()}
    assert out == {1: 1, 3: 60}
