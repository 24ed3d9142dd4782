"""Couriers' shifts, rebuilt from the gaps between their pings.

Pings are first counted per courier and slot of time that is no longer than the
gap. All pings of a slot belong to one shift, so only slots are put in order: their
number depends on the time covered, not on how often a courier pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def courier_shifts(pings: DataFrame, couriers: DataFrame, states: DataFrame, gap_min: int = 20) -> DataFrame:
    """One row per shift of a known courier: its first and last ping, the seconds
    between them, the distinct pings, and the jobs delivered in it. A ping that comes
    ``gap_min`` minutes or more after the one before starts a new shift. Pings without
    a position count too."""
    slot_s = gap_min * 60

    def slot(time: str):
        return F.floor(F.unix_micros(time) / (slot_s * 1_000_000))

    known = pings.join(couriers.select("driver_id").distinct(), "driver_id", "left_semi").where("captured is not null")
    slots = known.groupBy("driver_id", slot("captured").alias("slot")).agg(
        F.min("captured").alias("first"), F.max("captured").alias("last"), F.countDistinct("ping_id").alias("n")
    )
    in_order = Window.partitionBy("driver_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(F.coalesce(gap >= slot_s * 1_000_000, F.lit(True)), F.col("first"))
    slots = slots.withColumn("start", starts).withColumn("shift_start", F.last("start", ignorenulls=True).over(in_order))
    # The part of a slot that its shift covers: a delivery after its last ping still
    # lies in the shift if the next slot belongs to it too.
    following = F.lead("shift_start").over(in_order) == F.col("shift_start")
    slots = slots.withColumn("goes_on", F.coalesce(following, F.lit(False)))

    delivered = states.where("status_id = 4 and end_time is not null and driver_id is not null").select("driver_id", "end_time", slot("end_time").alias("slot"))
    inside = (F.col("end_time") >= F.col("shift_start")) & (F.col("goes_on") | (F.col("end_time") <= F.col("last")))
    jobs = delivered.join(slots, ["driver_id", "slot"]).where(inside).groupBy("driver_id", "slot").agg(F.count("*").alias("jobs"))
    shifts = slots.join(jobs, ["driver_id", "slot"], "left").groupBy("driver_id", "shift_start").agg(
        F.max("last").alias("shift_end"), F.sum("n").alias("n_pings"), F.coalesce(F.sum("jobs"), F.lit(0)).alias("n_delivered")
    )
    seconds = F.unix_timestamp("shift_end") - F.unix_timestamp("shift_start")
    return shifts.select("driver_id", "shift_start", "shift_end", seconds.alias("seconds"), "n_pings", "n_delivered")
