"""Dispatch questions over job states and courier positions, answered for all
areas and couriers at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _minutes_before(as_of: datetime, minutes: int):
    return F.timestamp_add("MINUTE", F.lit(-minutes), F.lit(as_of))


def _per_area(areas: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Every accepted area with its count (0 if absent)."""
    return areas.select("area_id").join(counts, "area_id", "left").select(
        "area_id", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def pending_by_area(states: DataFrame, restaurant_places: DataFrame, areas: DataFrame) -> DataFrame:
    """Pending jobs per restaurant area, whatever their age."""
    pending = states.filter(F.col("status_id") == 1).join(
        restaurant_places.select("restaurant_id", "area_id"), "restaurant_id"
    )
    counts = pending.groupBy("area_id").agg(F.count(F.lit(1)).alias("jobs_pending"))
    return _per_area(areas, counts, "jobs_pending")


def couriers_by_area(positions: DataFrame, index, areas: DataFrame, as_of: datetime, period_min: int = 20) -> DataFrame:
    """Positions captured strictly after as_of - period, counted in every
    area that contains them (busy couriers included)."""
    recent = positions.filter(F.col("captured") > _minutes_before(as_of, period_min))
    counts = index.place_all(recent).groupBy("area_id").agg(F.count(F.lit(1)).alias("drivers_in_area"))
    return _per_area(areas, counts, "drivers_in_area")


def inbound_by_area(states: DataFrame, areas: DataFrame, as_of: datetime, period_min: int = 20) -> DataFrame:
    """Active jobs collected strictly after as_of - period, per drop-off area
    (carried on the job state, so no join back to the requests). Counts
    jobs, not couriers; a NULL collection time never counts."""
    inbound = states.filter(
        F.col("status_id").isin(2, 3) & (F.col("payload_collected_time") > _minutes_before(as_of, period_min))
    )
    counts = inbound.groupBy(F.col("dropoff_area_id").alias("area_id")).agg(
        F.count(F.lit(1)).alias("drivers_soon_to_be_in_area")
    )
    return _per_area(areas, counts, "drivers_soon_to_be_in_area")


def coverage_map(
    current: DataFrame,
    pending: DataFrame,
    drivers: DataFrame,
    inbound: DataFrame,
    centroids: DataFrame,
    polygons: DataFrame,
    period_min: int = 20,
    weight: float = 0.8,
) -> DataFrame:
    """Couriers still needed per area with a current forecast, and its share.

    rate = round(forecast / (60 / period)); needed = round(rate + pending -
    weight * drivers - weight * inbound), unclamped, half away from zero in
    exact decimals. The running total and the share use the total need over
    all rows (NULL share when it is 0). This is the one-moment case of
    :func:`courierflow.operators.coverage.coverage_at`.
    """
    from courierflow.operators.coverage import coverage_at

    def at(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", F.lit(0))

    counts = at(pending).join(at(inbound), ["as_of", "area_id"], "full_outer")
    out = coverage_at(at(current), counts, at(drivers), centroids, polygons, period_min, weight)
    return out.drop("as_of")


def busy_couriers(states: DataFrame, as_of: datetime, minutes: int = 60) -> DataFrame:
    """Distinct couriers with an active (2-3) job started strictly after
    as_of - minutes; jobs without a driver make nobody busy."""
    return (
        states.filter(
            F.col("status_id").isin(2, 3)
            & (F.col("start_time") > _minutes_before(as_of, minutes))
            & F.col("driver_id").isNotNull()
        )
        .select("driver_id")
        .distinct()
    )


def idle_couriers(positions: DataFrame, busy: DataFrame, as_of: datetime, seen_min: int = 20) -> DataFrame:
    """Couriers seen strictly after as_of - seen_min and not busy."""
    seen = positions.filter(F.col("captured") > _minutes_before(as_of, seen_min))
    return seen.join(busy, "driver_id", "left_anti").select("driver_id", "captured")


def courier_active_jobs(states: DataFrame, couriers: DataFrame) -> DataFrame:
    """Jobs in status 2 or 3 per distinct courier, 0 if none."""
    counts = (
        states.filter(F.col("status_id").isin(2, 3) & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("active_jobs"))
    )
    return couriers.select("driver_id").distinct().join(counts, "driver_id", "left").select(
        "driver_id", F.coalesce(F.col("active_jobs"), F.lit(0)).cast("bigint").alias("active_jobs")
    )


def pending_due_count(states: DataFrame, as_of: datetime, before_min: int = 10, after_min: int = 30) -> DataFrame:
    """Pending jobs with pickup in [as_of - before, as_of + after]."""
    lo = _minutes_before(as_of, before_min)
    hi = F.timestamp_add("MINUTE", F.lit(after_min), F.lit(as_of))
    return states.filter((F.col("status_id") == 1) & F.col("pickup_time").between(lo, hi)).agg(
        F.count(F.lit(1)).alias("n_jobs")
    )


# Time limits per state: (status, column holding the state's start, seconds).
STALL_LIMITS = ((1, "create_time", 90), (2, "start_time", 600), (3, "payload_collected_time", 600))


def stalled_jobs(states: DataFrame, as_of: datetime, limits=STALL_LIMITS) -> DataFrame:
    """Jobs strictly over their state's time limit at as_of."""
    since = F.lit(None).cast("timestamp")
    limit = F.lit(None).cast("bigint")
    for status, column, seconds in reversed(limits):
        since = F.when(F.col("status_id") == status, F.col(column)).otherwise(since)
        limit = F.when(F.col("status_id") == status, F.lit(seconds)).otherwise(limit)
    age = F.unix_timestamp(F.lit(as_of)) - F.unix_timestamp(F.col("since"))
    return (
        states.select("job_id", "status_id", since.alias("since"), limit.alias("_limit"))
        .filter(F.col("since").isNotNull() & (age > F.col("_limit")))
        .select("job_id", "status_id", "since", (age - F.col("_limit")).cast("bigint").alias("overdue_seconds"))
    )
