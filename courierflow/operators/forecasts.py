"""Stored forecasts: first-write-wins appends, the forecasts in force, map
shading, forecast-versus-actual, the forecaster's work list, and scoring
against the persistence baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hours(n: int):
    return F.make_interval(hours=F.lit(n))


def prediction_append(store: DataFrame | None, new: DataFrame) -> DataFrame:
    """Decide each new forecast row against the store and earlier new rows.

    Rows are taken in written_at order (ties by lowest forecast_id); the first
    write of an (area_id, start_hour) is accepted, later writes of that hour
    are refused whatever their value, and an hour already stored refuses
    every new write. ``store`` holds accepted rows (area_id, start_hour).
    Returns the new rows with ``accepted``.
    """
    rows = new.select(
        "forecast_id", "area_id", "start_hour", F.col("predicted_value").cast("decimal(18,6)").alias("predicted_value"),
        "written_at",
    )
    order = Window.partitionBy("area_id", "start_hour").orderBy("written_at", "forecast_id")
    decided = rows.withColumn("accepted", F.row_number().over(order) == 1)
    if store is not None:
        present = store.select("area_id", "start_hour").distinct().withColumn("_present", F.lit(True))
        decided = decided.join(present, ["area_id", "start_hour"], "left").withColumn(
            "accepted", F.col("accepted") & F.col("_present").isNull()
        )
    return decided.select("forecast_id", "area_id", "start_hour", "predicted_value", "accepted")


def stored_forecasts(appended: DataFrame) -> DataFrame:
    """The forecast store: accepted rows, one per area-hour."""
    return appended.filter("accepted").select("area_id", "start_hour", "predicted_value")


def append_to_store(store_path: str, appended: DataFrame) -> None:
    """Append the accepted rows to the stored forecast table."""
    stored_forecasts(appended).write.mode("append").parquet(store_path)


def forecast_hour_in_force(as_of: datetime, grace_min: int = 3):
    """The hour whose forecast is in force: as_of floored to the hour, or the
    previous hour while the minute of as_of is at most ``grace_min``."""
    t = F.lit(as_of)
    hour = F.date_trunc("hour", t)
    return F.when(F.minute(t) <= grace_min, hour - _hours(1)).otherwise(hour)


def current_forecasts(stored: DataFrame, as_of: datetime, grace_min: int = 3) -> DataFrame:
    return stored.filter(F.col("start_hour") == forecast_hour_in_force(as_of, grace_min)).select(
        "area_id", "start_hour", "predicted_value"
    )


def latest_forecast(stored: DataFrame) -> DataFrame:
    """Each area's stored forecast with the greatest start_hour."""
    last = stored.groupBy("area_id").agg(F.max(F.struct("start_hour", "predicted_value")).alias("l"))
    return last.select("area_id", F.col("l.start_hour").alias("start_hour"), F.col("l.predicted_value").alias("predicted_value"))


def area_opacity(stored: DataFrame, areas: DataFrame, as_of: datetime) -> DataFrame:
    """Each accepted area's latest forecast, if in the future, over the sum
    of all future forecasts (0 counts as 1). The total is one aggregate row
    joined by a constant key, not a cross join."""
    future = stored.filter(F.col("start_hour") > F.lit(as_of))
    total = future.agg(F.sum("predicted_value").alias("total")).select(
        F.when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("total")).cast("double").alias("total"),
        F.lit(1).alias("_k"),
    )
    latest = latest_forecast(stored).filter(F.col("start_hour") > F.lit(as_of))
    latest = latest.join(areas.select("area_id"), "area_id", "left_semi").withColumn("_k", F.lit(1))
    return latest.join(F.broadcast(total), "_k").select(
        "area_id", "start_hour", (F.col("predicted_value").cast("double") / F.col("total")).alias("opacity")
    )


def actuals_vs_forecasts(
    stored: DataFrame, series: DataFrame, range_start: datetime, range_end: datetime, zone: str = "UTC"
) -> DataFrame:
    """Stored forecasts in an inclusive hour range with the actual count of
    the same area-hour (NULL when the series has no such row)."""
    f = stored.filter(F.col("start_hour").between(F.lit(range_start), F.lit(range_end)))
    j = f.join(series, ["area_id", "start_hour"], "left")
    return j.select(
        "area_id",
        F.from_utc_timestamp(F.col("start_hour"), zone).alias("hour"),
        F.col("predicted_value").alias("prediction"),
        F.col("count_of_jobs").alias("actual"),
    )


def unforecast_hours(series: DataFrame, stored: DataFrame, as_of: datetime, steps: int = 1) -> DataFrame:
    """Closed series hours (before the current hour) whose hour plus
    ``steps`` has no stored forecast for the same area."""
    closed = series.filter(F.col("start_hour") < F.date_trunc("hour", F.lit(as_of)))
    target = stored.select("area_id", (F.col("start_hour") - _hours(steps)).alias("start_hour"))
    return closed.join(target, ["area_id", "start_hour"], "left_anti").select("area_id", "start_hour", "count_of_jobs")


def areas_with_forecasts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_forecasts"))


def persistence_forecast(series: DataFrame, steps: int = 1) -> DataFrame:
    """Next equals current: the count at h is the forecast for h + steps."""
    return series.select(
        "area_id",
        (F.col("start_hour") + _hours(steps)).alias("start_hour"),
        F.col("count_of_jobs").cast("decimal(18,6)").alias("predicted_value"),
    )


def scored_hours(series: DataFrame, stored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Series hours that have both a stored forecast and a baseline one."""
    s = series.select("area_id", "start_hour", F.col("count_of_jobs").alias("actual"))
    m = stored.select("area_id", "start_hour", F.col("predicted_value").cast("double").alias("model"))
    b = baseline.select("area_id", "start_hour", F.col("predicted_value").cast("double").alias("baseline"))
    return s.join(m, ["area_id", "start_hour"]).join(b, ["area_id", "start_hour"])


def _frame(window: int):
    return Window.partitionBy("area_id").orderBy("start_hour").rowsBetween(-(window - 1), Window.currentRow)


def rolling_aae(scored: DataFrame, window: int = 1000) -> DataFrame:
    """Mean absolute error of model and baseline over each scored hour and up
    to window - 1 earlier scored hours of the same area."""
    w = _frame(window)
    return scored.select(
        "area_id",
        "start_hour",
        "actual",
        F.avg(F.abs(F.col("actual") - F.col("model"))).over(w).alias("aae_model"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).over(w).alias("aae_baseline"),
    )


def rolling_alt_mape(scored: DataFrame, window: int = 1000) -> DataFrame:
    """100 * sum|error| / sum|actual| over the same frames; NULL when the
    frame's actuals are all zero."""
    w = _frame(window)
    denom = F.sum(F.abs(F.col("actual"))).over(w)
    return scored.select(
        "area_id",
        "start_hour",
        F.when(denom != 0, 100.0 * F.sum(F.abs(F.col("actual") - F.col("model"))).over(w) / denom).alias("alt_mape_model"),
        F.when(denom != 0, 100.0 * F.sum(F.abs(F.col("actual") - F.col("baseline"))).over(w) / denom).alias(
            "alt_mape_baseline"
        ),
    )


def forecast_scorecard(scored: DataFrame) -> DataFrame:
    """Per area over all scored hours: error of model and baseline and
    whether the model beats the baseline."""
    err_m = F.abs(F.col("actual") - F.col("model"))
    err_b = F.abs(F.col("actual") - F.col("baseline"))
    g = scored.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(err_m).alias("aae_model"),
        F.avg(err_b).alias("aae_baseline"),
        F.sum(err_m).alias("_sm"),
        F.sum(err_b).alias("_sb"),
        F.sum(F.abs(F.col("actual"))).alias("_sa"),
    )
    return g.select(
        "area_id",
        "n_scored",
        "aae_model",
        "aae_baseline",
        F.when(F.col("_sa") != 0, 100.0 * F.col("_sm") / F.col("_sa")).alias("alt_mape_model"),
        F.when(F.col("_sa") != 0, 100.0 * F.col("_sb") / F.col("_sa")).alias("alt_mape_baseline"),
        (F.col("aae_model") < F.col("aae_baseline")).alias("beats_baseline"),
    )
