"""Query plans about the fleet over its whole history: assignments and shifts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courierflow.operators import assignment
from courierflow.operators import locations as location_ops
from courierflow.operators import shifts as shift_ops
from courierflow.plans.catalog import END, Delivery

FIRST_ROUND = datetime(2025, 3, 3, 0, 10)


def dispatch_assignment(spark: SparkSession, root: str, first: datetime = FIRST_ROUND, last: datetime = END) -> DataFrame:
    """Jobs that central dispatch would give to idle couriers every ten minutes."""
    d = Delivery(spark, root)
    rounds = assignment.Rounds(first, last)
    history = d.history(last).checkpoint()  # read for busy couriers and for open jobs
    known = location_ops.known_drivers(d.table("couriers"))
    pings = d.table("courier_pings").where("coordinates is not null").join(known, "driver_id", "left_semi")
    couriers = assignment.available_couriers(pings.select("driver_id", "ping_id", "coordinates.x", "coordinates.y", "captured"), history, rounds)
    return assignment.assign_jobs(couriers, assignment.open_jobs(history, d.restaurant_places, rounds))


def courier_shifts(spark: SparkSession, root: str, gap_min: int = 20) -> DataFrame:
    """Working time of every courier, with the deliveries made in it."""
    d = Delivery(spark, root)
    return shift_ops.courier_shifts(d.table("courier_pings"), d.table("couriers"), d.states(END), gap_min)
