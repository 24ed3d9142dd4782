"""Plans for the time ahead: hotspots, staffing, delivery times and new zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import delivery_times, seasonal
from courierflow.operators import demand as demand_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators.zone_candidates import busy_patches
from courierflow.plans.catalog import DISPATCH, END, Delivery
from courierflow.plans.dispatch import coverage_of_forecasts
from courierflow.schemas import PREDICTIONS, SERIES
from courierflow.session import scratch_path
from courierflow.sources.ledger import Ledger

HOTSPOT_COLUMNS = [
    "area_id", "start_hour", "predicted_value", "rate_of_jobs", "jobs_pending", "drivers_in_area",
    "drivers_soon_to_be_in_area", "amount_of_drivers_needed", "coverage",
]


def _counts(d: Delivery, received: tuple[datetime | None, datetime]) -> DataFrame:
    """Hourly counts of the jobs whose requests were received in a span of time
    (after its start, if it has one, up to its end)."""
    after, until = received
    requests = d.table("delivery_requests").where(F.col("received_at") <= F.lit(until))
    if after is not None:
        requests = requests.where(F.col("received_at") > F.lit(after))
    jobs = job_ops.accepted_jobs(intake_ops.request_intake(requests, d.table("restaurants"), d.index))
    return demand_ops.hourly_counts(demand_ops.jobs_with_area(jobs, d.restaurant_places))


def run_hotspot_pass(
    spark: SparkSession, root: str, out: str, as_of: datetime = DISPATCH, period_min: int = 20, weight: float = 0.8
) -> DataFrame:
    """One scheduled pass from new requests to the hotspot map.

    It starts from the tables that the last finished pass left under ``out``: counts
    the requests received since, extends the demand series to the last closed hour,
    adds what changed to each area's model, forecasts the current hour and finds where
    couriers are needed. Each step is written before the next one reads it. A pass that
    was stopped left nothing in force, and the next one makes up for it.
    """
    d = Delivery(spark, root)
    ledger = Ledger(spark, out)
    last = ledger.last()
    if last and last[1] >= as_of:
        raise ValueError(f"a pass at {last[1]} is already in force")
    hour = as_of.replace(minute=0, second=0, microsecond=0)

    # Counts include hours still open, whose jobs are already ordered.
    new = _counts(d, (last[1] if last else None, as_of))
    counts = ledger.write(demand_ops.add_counts(ledger.snapshot("hourly_counts", SERIES), new), "hourly_counts")
    before = ledger.snapshot("demand_series", SERIES)
    series = ledger.write(demand_ops.closed_series(counts, as_of), "demand_series")
    models = ledger.snapshot("models", seasonal.MODEL)
    models = ledger.write(seasonal.learn(models, seasonal.changes(series, before), hour), "models")

    value = F.round("expected", 6).cast("decimal(18,6)").alias("predicted_value")
    forecasts = ledger.write(seasonal.forecast(models, hour, 1).select("area_id", "start_hour", value), "forecasts")
    needs = coverage_of_forecasts(d, forecasts.select(F.lit(as_of).alias("as_of"), "area_id", "predicted_value"), [as_of], period_min, weight)
    hotspots = ledger.write(forecasts.join(needs, "area_id").select(*HOTSPOT_COLUMNS), "hotspots")
    ledger.commit(as_of)
    return hotspots


def stored_forecasts(spark: SparkSession, out: str) -> DataFrame:
    """The forecasts of all finished hotspot passes."""
    return Ledger(spark, out).read("forecasts", PREDICTIONS)


def hotspot_refresh(spark: SparkSession, root: str, as_of: datetime = DISPATCH, out: str | None = None) -> DataFrame:
    """Where couriers are needed now, by forecasts for every area, quiet ones included.
    Without ``out``, the pass starts from nothing in a new folder."""
    return run_hotspot_pass(spark, root, out or scratch_path(spark, "hotspots"), as_of)


def weekly_staffing_plan(spark: SparkSession, root: str, as_of: datetime = datetime(2025, 4, 21)) -> DataFrame:
    """Expected jobs and couriers needed per area in each hour of the coming week."""
    d = Delivery(spark, root)
    series = demand_ops.closed_series(_counts(d, (None, as_of)), as_of)
    model = seasonal.learn(None, seasonal.first_changes(series), as_of)
    delivered = d.states(as_of).where("status_id = 4 and start_time is not null and end_time is not null")
    seconds = F.unix_timestamp("end_time") - F.unix_timestamp("start_time")
    held = delivered.agg(F.avg(seconds).alias("seconds"))  # one row
    plan = seasonal.forecast(model.checkpoint(), as_of, seasonal.WEEK).join(F.broadcast(held))
    needed = F.ceil(F.col("expected") * F.col("seconds") / 3600).cast("bigint")
    return plan.select("area_id", "start_hour", F.col("expected").alias("expected_jobs"), needed.alias("couriers_needed"))


def new_zone_candidates(spark: SparkSession, root: str, cell: str = "0.01", min_share: str = "0.005") -> DataFrame:
    """Patches with many drop-offs that lie in no zone yet, busiest first."""
    outside = Delivery(spark, root).jobs.where("dropoff_area_id is null")
    return busy_patches(outside.select(F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y")), cell, min_share)


def delivery_eta(spark: SparkSession, root: str, split: datetime = datetime(2025, 4, 21), out: str | None = None) -> DataFrame:
    """Predicted and actual seconds from order to delivery of each job since ``split``,
    by a model of the deliveries made before. The model is saved to ``out``, by default
    a new folder; predictions are NULL if there was nothing to learn from."""
    d = Delivery(spark, root)
    columns = ["job_id", "restaurant_id", "create_time", "pickup_time", "package_size", "dropoff_x", "dropoff_y"]
    inputs = delivery_times.order_inputs(d.jobs.select(*columns).checkpoint(), d.resolved_claims, d.table("route_quotes"), d.restaurant_places).checkpoint()
    seconds = F.unix_timestamp("end_time") - F.unix_timestamp("create_time")
    jobs = d.states(END).select("job_id", "create_time", "end_time", F.when(F.col("status_id") == 4, seconds).alias("seconds")).checkpoint()
    learned = delivery_times.learn_durations(inputs, jobs.where(F.col("end_time") < F.lit(split)), out or scratch_path(spark, "delivery-times"))
    asked = jobs.where(F.col("create_time") >= F.lit(split)).select("job_id", F.col("seconds").alias("actual_s"))
    if learned is None:
        return asked.select("job_id", F.lit(None).cast("double").alias("predicted_s"), "actual_s")
    return delivery_times.predict_durations(learned, inputs).join(asked, "job_id")
