"""Query plans for the hourly demand series and its forecasts. Each function
takes (spark, root) and returns the result DataFrame with the documented
defaults."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import demand as demand_ops
from courierflow.operators import forecasts as forecast_ops
from courierflow.operators import models as model_ops
from courierflow.plans.catalog import DISPATCH, END, Delivery
from courierflow.sources import series_files

MERGE_CUTOFF = datetime(2025, 4, 14)


def hourly_demand_build(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly job counts per restaurant zone."""
    return Delivery(spark, root).series


def hourly_demand_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Jobs left out of the series because their restaurant has no zone."""
    return demand_ops.arealess_jobs(Delivery(spark, root).jobs_area)


def hourly_demand_merge(spark: SparkSession, root: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Stored series of jobs received by the cutoff, merged with the batch
    of jobs received after it."""
    d = Delivery(spark, root)
    ja = d.jobs_area
    stored = demand_ops.hourly_demand(ja.filter(F.col("received_at") <= F.lit(cutoff)))
    batch = ja.filter(F.col("received_at") > F.lit(cutoff))
    return demand_ops.merge_hourly_demand(stored, batch)


def last_demand_hour(spark: SparkSession, root: str) -> DataFrame:
    """Last hour of each zone's series."""
    return demand_ops.last_demand_hour(Delivery(spark, root).series)


def series_resample(spark: SparkSession, root: str, every: str = "day") -> DataFrame:
    """Series rolled up to calendar periods."""
    return demand_ops.resample_series(Delivery(spark, root).series, every)


def series_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of two overlapping extracts of the series."""
    s = Delivery(spark, root).series
    early = s.filter(F.col("start_hour") < F.lit(datetime(2025, 4, 14)))
    late = s.filter(F.col("start_hour") >= F.lit(datetime(2025, 4, 7)))
    return demand_ops.union_series(early, late)


def series_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one training CSV per zone; report rows written per zone."""
    from courierflow.session import scratch_path

    target = out or scratch_path(spark, "series-export")
    return series_files.export_series(Delivery(spark, root).series, target)


def training_slice(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """First n hours of each zone's series."""
    return demand_ops.training_slice(Delivery(spark, root).series, n)


def running_share(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each zone's demand and its share."""
    return demand_ops.running_share(Delivery(spark, root).series)


def area_job_rate(spark: SparkSession, root: str, as_of: datetime = DISPATCH, period_min: int = 20) -> DataFrame:
    """Current hour's demand per zone scaled to a dispatch period."""
    return demand_ops.area_job_rate(Delivery(spark, root).series, as_of, period_min)


def late_request_report(spark: SparkSession, root: str, delay_min: int = 60) -> DataFrame:
    """Requests that arrived after their pickup hour closed, per zone and day."""
    return demand_ops.late_request_report(Delivery(spark, root).jobs_area, delay_min)


# --- stored forecasts -----------------------------------------------------------------


def _appended(d: Delivery) -> DataFrame:
    return forecast_ops.prediction_append(None, d.table("area_forecasts"))


def _stored(d: Delivery) -> DataFrame:
    return forecast_ops.stored_forecasts(_appended(d))


def prediction_append(spark: SparkSession, root: str) -> DataFrame:
    """Replay the forecast log into an empty store: first write wins."""
    return _appended(Delivery(spark, root))


def current_forecasts(spark: SparkSession, root: str, as_of: datetime = datetime(2025, 4, 27, 21, 2)) -> DataFrame:
    """Forecasts in force at as_of."""
    return forecast_ops.current_forecasts(_stored(Delivery(spark, root)), as_of)


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's most recent stored forecast."""
    return forecast_ops.latest_forecast(_stored(Delivery(spark, root)))


def area_opacity(spark: SparkSession, root: str, as_of: datetime = datetime(2025, 4, 27, 12, 0)) -> DataFrame:
    """Each zone's latest future forecast as a share of all future forecasts."""
    d = Delivery(spark, root)
    return forecast_ops.area_opacity(_stored(d), d.areas, as_of)


def actuals_vs_forecasts(
    spark: SparkSession,
    root: str,
    range_start: datetime = datetime(2025, 4, 20),
    range_end: datetime = datetime(2025, 4, 27, 23),
    zone: str = "UTC",
) -> DataFrame:
    """Stored forecasts against actual demand over an inclusive hour range."""
    d = Delivery(spark, root)
    return forecast_ops.actuals_vs_forecasts(_stored(d), d.series, range_start, range_end, zone)


def unforecast_hours(spark: SparkSession, root: str, as_of: datetime = END, steps: int = 1) -> DataFrame:
    """Closed hours whose next hour has no stored forecast."""
    d = Delivery(spark, root)
    return forecast_ops.unforecast_hours(d.series, _stored(d), as_of, steps)


def areas_with_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Zones with any stored forecast, and how many."""
    return forecast_ops.areas_with_forecasts(_stored(Delivery(spark, root)))


def persistence_forecast(spark: SparkSession, root: str, steps: int = 1) -> DataFrame:
    """The trivial comparison forecast."""
    return forecast_ops.persistence_forecast(Delivery(spark, root).series, steps)


def _scored(d: Delivery) -> DataFrame:
    return forecast_ops.scored_hours(d.series, _stored(d), forecast_ops.persistence_forecast(d.series))


def rolling_aae(spark: SparkSession, root: str, window: int = 1000) -> DataFrame:
    """Rolling mean absolute error of stored forecasts and of persistence."""
    return forecast_ops.rolling_aae(_scored(Delivery(spark, root)), window)


def rolling_alt_mape(spark: SparkSession, root: str, window: int = 1000) -> DataFrame:
    """Rolling alternative MAPE of stored forecasts and of persistence."""
    return forecast_ops.rolling_alt_mape(_scored(Delivery(spark, root)), window)


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone report card of stored forecasts against persistence."""
    return forecast_ops.forecast_scorecard(_scored(Delivery(spark, root)))


# --- forecasting ----------------------------------------------------------------------


def demand_forecast(spark: SparkSession, root: str, steps: int = 1) -> DataFrame:
    """Seasonal-mean forecast for every observed zone-hour, steps ahead."""
    return model_ops.seasonal_mean_forecast(Delivery(spark, root).series, steps)


def model_selection(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Best candidate rule per zone by backtest on its training slice."""
    return model_ops.model_selection(demand_ops.training_slice(Delivery(spark, root).series, n))


def trainable_areas(spark: SparkSession, root: str, min_rows: int = 1000) -> DataFrame:
    """Zones ready for their first model search."""
    d = Delivery(spark, root)
    return model_ops.trainable_areas(d.series, d.table("model_runs"), min_rows)


def training_status(spark: SparkSession, root: str, as_of: datetime = END, ttl_hours: int = 4) -> DataFrame:
    """Whether a model search is running, per zone and for the global lock."""
    return model_ops.training_status(Delivery(spark, root).table("model_runs"), as_of, ttl_hours)


def forecast_refresh(spark: SparkSession, root: str, as_of: datetime = END, min_rows: int = 1000) -> DataFrame:
    """One scheduled pass: forecasts for every closed, unforecast hour of the
    zones that have or qualify for a model."""
    d = Delivery(spark, root)
    series = d.series.checkpoint()
    work = forecast_ops.unforecast_hours(series, _stored(d), as_of, 1)
    return model_ops.refresh_forecasts(series, work, model_ops.chosen_rules(series, d.table("model_runs"), min_rows))


def forecast_backfill(spark: SparkSession, root: str, end: datetime = END, min_rows: int = 1000) -> DataFrame:
    """All forecasts an hour-by-hour replay of the refresh pass adds up to
    ``end``. A forecast depends only on data up to its base hour and a zone
    never leaves the pass once in it, so the replay adds exactly the rows of
    one pass at ``end``; they are computed in that single set-based pass."""
    return forecast_refresh(spark, root, end, min_rows)
