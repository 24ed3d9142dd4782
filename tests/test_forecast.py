"""Forecast rules, model search, scoring and the forecast store."""

from datetime import datetime as dt
from datetime import timedelta
from decimal import Decimal

from courierflow.operators import demand as demand_ops
from courierflow.operators import forecasts as forecast_ops

SERIES = "area_id long, start_hour timestamp, count_of_jobs long"
BASE = dt(2025, 3, 3)  # a Monday


def _weekly(spark, weeks=6, areas=(1,)):
    rows = []
    for a in areas:
        for h in range(weeks * 168):
            t = BASE + timedelta(hours=h)
            rows.append((a, t, (t.weekday() + 1) * (t.hour + 1) + a))
    return spark.createDataFrame(rows, SERIES)


def test_rolling_errors_example(spark):
    t = [BASE + timedelta(hours=h) for h in range(3)]
    scored = spark.createDataFrame(
        [(1, t[0], 2, 1.0, 9.0), (1, t[1], 0, 1.0, 9.0), (1, t[2], 4, 2.0, 9.0)],
        "area_id long, start_hour timestamp, actual long, model double, baseline double",
    )
    aae = {r.start_hour: r.aae_model for r in forecast_ops.rolling_aae(scored, 1000).collect()}
    mape = {r.start_hour: r.alt_mape_model for r in forecast_ops.rolling_alt_mape(scored, 1000).collect()}
    assert abs(aae[t[2]] - 4 / 3) < 1e-12 and round(mape[t[2]], 2) == 66.67
    two = {r.start_hour: r.aae_model for r in forecast_ops.rolling_aae(scored, 2).collect()}
    assert abs(two[t[2]] - 1.5) < 1e-12


def test_first_write_wins_and_reappend_accepts_nothing(spark):
    h = dt(2025, 4, 1, 12)
    log = spark.createDataFrame(
        [(1, 1, h, Decimal("2.5"), dt(2025, 4, 1, 11)), (2, 1, h, Decimal("3.0"), dt(2025, 4, 1, 11, 1)),
         (3, 2, h, Decimal("1.0"), dt(2025, 4, 1, 11))],
        "forecast_id long, area_id long, start_hour timestamp, predicted_value decimal(18,6), written_at timestamp",
    )
    first = forecast_ops.prediction_append(None, log)
    assert {r.forecast_id: r.accepted for r in first.collect()} == {1: True, 2: False, 3: True}
    store = forecast_ops.stored_forecasts(first)
    assert [str(r.predicted_value) for r in store.filter("area_id = 1").collect()] == ["2.500000"]
    again = forecast_ops.prediction_append(store, log)
    assert again.filter("accepted").count() == 0


def test_opacity_shares_of_future_total(spark):
    stored = spark.createDataFrame(
        [(1, dt(2025, 4, 1, 13), Decimal("2")), (1, dt(2025, 4, 1, 14), Decimal("3")), (2, dt(2025, 4, 1, 13), Decimal("5")),
         (2, dt(2025, 4, 1, 11), Decimal("100"))],
        "area_id long, start_hour timestamp, predicted_value decimal(18,6)",
    )
    areas = spark.createDataFrame([(1,), (2,)], "area_id long")
    out = {r.area_id: r.opacity for r in forecast_ops.area_opacity(stored, areas, dt(2025, 4, 1, 12)).collect()}
    assert abs(out[1] - 0.3) < 1e-12 and abs(out[2] - 0.5) < 1e-12
