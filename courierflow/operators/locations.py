"""Courier positions: the last known point of every courier from the ping log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_pings(pings: DataFrame, as_of: datetime) -> DataFrame:
    """Pings with coordinates, captured by as_of."""
    return pings.filter(F.col("coordinates").isNotNull() & (F.col("captured") <= F.lit(as_of))).select(
        "ping_id", "driver_id", F.col("coordinates.x").alias("x"), F.col("coordinates.y").alias("y"), "captured"
    )


def known_drivers(couriers: DataFrame) -> DataFrame:
    return couriers.select("driver_id").distinct()


def latest_positions(pings: DataFrame, couriers: DataFrame, as_of: datetime, minutes: int | None = None) -> DataFrame:
    """One row per known courier with a ping: the ping with the latest
    captured time (ties by highest ping id). Every ping refreshes the time,
    also when the point is unchanged. With ``minutes``, only couriers seen
    within so many minutes before as_of, and only their pings are read.
    ``max`` of a struct is a partial aggregate that takes copies of a ping as
    one, so pings are neither deduplicated nor shuffled before it."""
    p = usable_pings(pings, as_of).join(known_drivers(couriers), "driver_id", "left_semi")
    if minutes is not None:
        p = p.filter(F.col("captured") > F.lit(as_of - timedelta(minutes=minutes)))
    last = p.groupBy("driver_id").agg(F.max(F.struct("captured", "ping_id", "x", "y")).alias("p"))
    return last.select("driver_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("p.captured").alias("captured"))


def rejected_pings(pings: DataFrame, couriers: DataFrame, as_of: datetime) -> DataFrame:
    """Pings naming a driver the roster does not know."""
    unknown = usable_pings(pings, as_of).join(known_drivers(couriers), "driver_id", "left_anti")
    return unknown.dropDuplicates(["ping_id"])


def write_positions(positions: DataFrame, rejects: DataFrame, out: str) -> None:
    """The driver location table and the pings of unknown drivers, each as a
    new version of its table."""
    from courierflow.sources.versions import write_version

    write_version(positions, f"{out}/driver_location")
    write_version(rejects, f"{out}/rejected_pings")
