"""The hotspot coverage map at one or many moments from a single pass.

Job states come from one fold per job that records its state after every
step; the state at a moment is the last snapshot at or before it, so N
moments cost one fold, not N. Per-moment pending and inbound counts are N
sum columns of one partial aggregate per zone (no row is multiplied by N).
A courier counts at a moment through its latest ping inside that moment's
recency window, so each ping is looked at only for the moments whose window
holds it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators.jobs import state_at
from courierflow.operators.placement import AreaIndex


def _moment_array(moments: list[datetime]):
    return F.array(*[F.lit(m) for m in moments])


def job_counts_at(history: DataFrame, restaurant_places: DataFrame, moments: list[datetime], period_min: int):
    """Pending jobs per restaurant zone and recently collected active jobs
    per drop-off zone, at every moment. Each job row yields one row per role
    (restaurant zone, drop-off zone) carrying N per-moment flags, and one
    partial aggregate sums them, so the history is read once."""
    n = len(moments)
    pend, inb = [], []
    for m in moments:
        st = state_at(F.col("snaps"), F.lit(m))
        exists = F.col("create_time") <= F.lit(m)
        status = F.coalesce(st["status_id"], F.lit(1))
        recent = st["payload_collected_time"] > F.lit(m - timedelta(minutes=period_min))
        pend.append(F.when(exists & (status == 1), 1).otherwise(0))
        inb.append(F.when(exists & status.isin(2, 3) & recent, 1).otherwise(0))
    places = restaurant_places.select("restaurant_id", F.col("area_id").alias("_rest_area"))
    roles = F.array(
        F.struct(F.lit("p").alias("role"), F.col("_rest_area").alias("area_id"), F.array(*pend).alias("v")),
        F.struct(F.lit("b").alias("role"), F.col("dropoff_area_id").alias("area_id"), F.array(*inb).alias("v")),
    )
    rows = (
        history.join(places, "restaurant_id", "left")
        .select(F.explode(roles).alias("r"))
        .select("r.role", "r.area_id", "r.v")
        .filter(F.col("area_id").isNotNull())
    )
    sums = rows.groupBy("role", "area_id").agg(*[F.sum(F.col("v")[i]).alias(f"c{i}") for i in range(n)])
    long = sums.select(
        "role", "area_id", F.posexplode(F.array(*[F.col(f"c{i}") for i in range(n)])).alias("_i", "n")
    ).select("role", "area_id", F.get(_moment_array(moments), F.col("_i")).alias("as_of"), "n")
    return long.groupBy("as_of", "area_id").agg(
        F.sum(F.when(F.col("role") == "p", F.col("n")).otherwise(0)).cast("bigint").alias("jobs_pending"),
        F.sum(F.when(F.col("role") == "b", F.col("n")).otherwise(0)).cast("bigint").alias("drivers_soon_to_be_in_area"),
    )


def couriers_at(pings: DataFrame, index: AreaIndex, moments: list[datetime], period_min: int) -> DataFrame:
    """Couriers per zone at every moment: each courier's latest usable ping
    inside (moment - period, moment], counted in every containing zone.
    ``pings``: driver_id, ping_id, x, y, captured of known couriers."""
    width = timedelta(minutes=period_min)
    ms = _moment_array(moments)
    windows = F.filter(
        ms, lambda m: (F.col("captured") <= m) & (F.col("captured") > m - F.make_interval(mins=F.lit(period_min)))
    )
    lo, hi = min(moments) - width, max(moments)
    tagged = pings.filter((F.col("captured") > F.lit(lo)) & (F.col("captured") <= F.lit(hi))).withColumn(
        "as_of", F.explode(windows)
    )
    latest = tagged.groupBy("as_of", "driver_id").agg(F.max(F.struct("captured", "ping_id", "x", "y")).alias("p"))
    placed = index.place_all(latest.select("as_of", "driver_id", F.col("p.x").alias("x"), F.col("p.y").alias("y")))
    return placed.groupBy("as_of", "area_id").agg(F.count(F.lit(1)).alias("drivers_in_area"))


def coverage_at(
    forecasts_in_force: DataFrame,
    job_counts: DataFrame,
    drivers: DataFrame,
    centroids: DataFrame,
    polygons: DataFrame,
    period_min: int = 20,
    weight: float = 0.8,
) -> DataFrame:
    """Coverage rows per (as_of, area) for every zone with a forecast in
    force at that moment; need and share as in the single-moment map, the
    running total and share taken within each moment."""
    per_period = F.lit(60).cast("decimal(10,0)") / F.lit(period_min).cast("decimal(10,0)")
    w = F.lit(str(weight)).cast("decimal(10,4)")
    keys = ["as_of", "area_id"]
    j = (
        forecasts_in_force.join(job_counts, keys, "left")
        .join(drivers, keys, "left")
        .join(centroids, "area_id", "left")
        .join(polygons.select("area_id", "area_wkt"), "area_id", "left")
    )
    j = j.select(
        "as_of",
        "area_id",
        F.round(F.col("predicted_value") / per_period, 0).cast("bigint").alias("rate_of_jobs"),
        F.coalesce(F.col("jobs_pending"), F.lit(0)).cast("bigint").alias("jobs_pending"),
        F.coalesce(F.col("drivers_in_area"), F.lit(0)).cast("bigint").alias("drivers_in_area"),
        F.coalesce(F.col("drivers_soon_to_be_in_area"), F.lit(0)).cast("bigint").alias("drivers_soon_to_be_in_area"),
        "centroid_x",
        "centroid_y",
        "area_wkt",
    )
    needed = F.round(
        F.col("rate_of_jobs").cast("decimal(20,4)")
        + F.col("jobs_pending").cast("decimal(20,4)")
        - w * F.col("drivers_in_area").cast("decimal(20,4)")
        - w * F.col("drivers_soon_to_be_in_area").cast("decimal(20,4)"),
        0,
    ).cast("bigint")
    j = j.withColumn("amount_of_drivers_needed", needed)
    ordered = Window.partitionBy("as_of").orderBy("area_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("as_of")
    total = F.sum("amount_of_drivers_needed").over(whole)
    return j.select(
        "as_of",
        "area_id",
        "rate_of_jobs",
        "jobs_pending",
        "drivers_in_area",
        "drivers_soon_to_be_in_area",
        "amount_of_drivers_needed",
        F.sum("amount_of_drivers_needed").over(ordered).cast("bigint").alias("running_total"),
        F.when(total != 0, F.col("amount_of_drivers_needed") / total).cast("double").alias("coverage"),
        "centroid_x",
        "centroid_y",
        "area_wkt",
    )


def forecasts_in_force(stored: DataFrame, moments: list[datetime], grace_min: int = 3) -> DataFrame:
    """(as_of, area_id, predicted_value) for the hour in force at each moment."""
    pairs = F.array(*[F.struct(F.lit(m).alias("as_of"), _hour_in_force(m, grace_min).alias("start_hour")) for m in moments])
    hours = stored.sparkSession.range(1).select(F.explode(pairs).alias("h")).select("h.as_of", "h.start_hour")
    return stored.join(F.broadcast(hours), "start_hour").select("as_of", "area_id", "predicted_value")


def _hour_in_force(m: datetime, grace_min: int):
    hour = m.replace(minute=0, second=0, microsecond=0)
    if m.minute <= grace_min:
        hour -= timedelta(hours=1)
    return F.lit(hour)

