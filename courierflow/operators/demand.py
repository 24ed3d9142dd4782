"""Hourly demand series per delivery area.

Jobs count in their restaurant's area and in their pickup hour (floored).
Counts are a partial-then-final hash aggregate, so a hot area or restaurant
is combined on the map side. Gap filling works on the aggregated series
(one row per area-hour), windowed per area, never on raw jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _hour():
    return F.expr("INTERVAL 1 HOUR")


def jobs_with_area(jobs: DataFrame, restaurant_places: DataFrame) -> DataFrame:
    """Jobs with their restaurant's area (NULL when it lies in none)."""
    places = restaurant_places.select("restaurant_id", F.col("area_id"))
    return jobs.join(places, "restaurant_id", "left")


def hourly_counts(jobs_area: DataFrame) -> DataFrame:
    """Jobs per area and floored pickup hour; hours without jobs are absent."""
    return (
        jobs_area.filter(F.col("area_id").isNotNull())
        .groupBy("area_id", F.date_trunc("hour", F.col("pickup_time")).alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("count_of_jobs"))
    )


def fill_hour_gaps(counts: DataFrame, until: datetime | None = None) -> DataFrame:
    """Add zero rows for the empty hours between each area's first and last
    hour, and on to the last full hour before ``until`` if it is given. Input
    must hold at most one row per area-hour."""
    w = Window.partitionBy("area_id").orderBy("start_hour")
    nxt = F.lead("start_hour").over(w)
    end = F.col("start_hour")
    if until is not None:
        end = F.greatest(end, F.date_trunc("hour", F.lit(until)) - _hour())
    stepped = counts.withColumn("_last", F.coalesce(nxt - _hour(), end))
    exploded = stepped.select(
        "area_id",
        "start_hour",
        "count_of_jobs",
        F.explode(F.sequence(F.col("start_hour"), F.col("_last"), _hour())).alias("_h"),
    )
    return exploded.select(
        "area_id",
        F.col("_h").alias("start_hour"),
        F.when(F.col("_h") == F.col("start_hour"), F.col("count_of_jobs")).otherwise(F.lit(0)).cast("bigint").alias(
            "count_of_jobs"
        ),
    )


def hourly_demand(jobs_area: DataFrame) -> DataFrame:
    """Gap-free hourly series: one row per area and hour from its first to its
    last hour holding a job; areas without jobs have no rows."""
    return fill_hour_gaps(hourly_counts(jobs_area))


def add_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum of two tables of hourly counts, without filling gaps."""
    both = stored.select("area_id", "start_hour", "count_of_jobs").unionByName(counts)
    return both.groupBy("area_id", "start_hour").agg(F.sum("count_of_jobs").cast("bigint").alias("count_of_jobs"))


def closed_series(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Gap-free series of the hours that have closed by ``as_of``. Areas without
    recent jobs go on with zeros."""
    return fill_hour_gaps(counts.filter(F.col("start_hour") < F.date_trunc("hour", F.lit(as_of))), as_of)


def arealess_jobs(jobs_area: DataFrame) -> DataFrame:
    """Jobs left out of the series because their restaurant has no area."""
    return jobs_area.filter(F.col("area_id").isNull()).select("job_id", "restaurant_id", "pickup_time")


def merge_hourly_demand(stored: DataFrame, batch_jobs_area: DataFrame) -> DataFrame:
    """Add a batch of jobs to a stored series: old hours are incremented, new
    hours (however early or late) are added, and gaps are refilled."""
    return fill_hour_gaps(add_counts(stored, hourly_counts(batch_jobs_area)))


def last_demand_hour(series: DataFrame) -> DataFrame:
    """Last hour of each area's series, where gap filling resumes."""
    last = series.groupBy("area_id").agg(F.max(F.struct("start_hour", "count_of_jobs")).alias("l"))
    return last.select("area_id", F.col("l.start_hour").alias("last_hour"), F.col("l.count_of_jobs").alias("count_of_jobs"))


PERIODS = {"hour": "hour", "day": "day", "week": "week", "month": "month"}


def resample_series(series: DataFrame, every: str = "day") -> DataFrame:
    """Roll the series up to UTC calendar periods (weeks start on Monday)."""
    unit = PERIODS[every]
    return series.groupBy("area_id", F.date_trunc(unit, F.col("start_hour")).alias("period_start")).agg(
        F.min("start_hour").alias("first_hour"), F.sum("count_of_jobs").cast("bigint").alias("count_of_jobs")
    )


def union_series(*extracts: DataFrame) -> DataFrame:
    """Distinct union of series extracts: each area-hour row once."""
    out = extracts[0]
    for e in extracts[1:]:
        out = out.unionByName(e)
    return out.distinct()


def training_slice(series: DataFrame, n: int = 1000) -> DataFrame:
    """The n earliest hours of each area, numbered from 1. The per-area
    window is bounded by the hours of one area, not by job volume."""
    w = Window.partitionBy("area_id").orderBy("start_hour")
    return series.withColumn("row_number", F.row_number().over(w)).filter(F.col("row_number") <= n)


def running_share(series: DataFrame) -> DataFrame:
    """Each area's total demand, its running total in area_id order and its
    share of all demand. One row per area, so the unpartitioned window
    holds only as many rows as there are areas."""
    totals = series.groupBy("area_id").agg(F.sum("count_of_jobs").cast("bigint").alias("jobs"))
    ordered = Window.orderBy("area_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("area_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("jobs").over(everything)
    return totals.select(
        "area_id",
        "jobs",
        F.sum("jobs").over(ordered).cast("bigint").alias("running_total"),
        F.when(total != 0, F.col("jobs") / total).cast("double").alias("share"),
    )


def area_job_rate(series: DataFrame, as_of: datetime, period_min: int = 20) -> DataFrame:
    """Current hour's count scaled to a dispatch period, unrounded."""
    hour = F.date_trunc("hour", F.lit(as_of))
    return series.filter(F.col("start_hour") == hour).select(
        "area_id", "start_hour", (F.col("count_of_jobs") / (F.lit(60.0) / F.lit(period_min))).alias("rate")
    )


def late_request_report(jobs_area: DataFrame, delay_min: int = 60) -> DataFrame:
    """Jobs whose request arrived at or after the end of their pickup hour
    plus the allowed delay, per area and UTC pickup day."""
    hour_end = F.date_trunc("hour", F.col("pickup_time")) + _hour()
    late = jobs_area.filter(F.col("area_id").isNotNull()).withColumn("_end", hour_end).filter(
        F.col("received_at") >= F.timestamp_add("MINUTE", F.lit(delay_min), F.col("_end"))
    )
    lateness = F.unix_timestamp("received_at") - F.unix_timestamp("_end")
    return late.groupBy("area_id", F.to_date("pickup_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max(lateness).cast("bigint").alias("max_lateness_s")
    )


def write_series(series: DataFrame, path: str) -> str:
    """Write the series as the newest version of the stored series table
    (readers take the newest version, so it replaces the stored one)."""
    from courierflow.sources.versions import write_version

    return write_version(series, path)
