"""Query plans for boards, courier pay, service reports and table
maintenance. Each function takes (spark, root) and returns the result
DataFrame with the documented defaults."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import customers as customer_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators import locations as location_ops
from courierflow.operators import maintenance as maint_ops
from courierflow.operators import reports as report_ops
from courierflow.plans.catalog import END, Delivery
from courierflow.plans.dispatch import coverage_moments
from courierflow.schemas import TABLES
from courierflow.sources import tables as table_source

LOADED_UNTIL = datetime(2025, 4, 21)


def active_job_board(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Everything a courier needs about each job in progress."""
    d = Delivery(spark, root)
    details = d.job_details
    return report_ops.active_job_board(d.states(as_of), details, d.restaurant_places, d.table("job_statuses"), d.pricing())


def open_job_offers(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Offer card for every pending job with a known restaurant point."""
    d = Delivery(spark, root)
    details = d.job_details
    return report_ops.open_job_offers(d.states(as_of), details, d.restaurant_places, d.pricing())


def courier_history(spark: SparkSession, root: str, as_of: datetime = END, offset: int = 0, count: int = 10) -> DataFrame:
    """A page of each courier's finished jobs, newest first."""
    d = Delivery(spark, root)
    return report_ops.courier_history(d.states(as_of), d.restaurant_places, d.pricing(), offset, count)


def courier_stats(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Time spent on and money earned from finished jobs, per courier."""
    d = Delivery(spark, root)
    return report_ops.courier_stats(d.states(as_of), d.table("couriers"), d.pricing())


def courier_daily_earnings(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Deliveries, money and time per courier and day."""
    d = Delivery(spark, root)
    return report_ops.courier_daily_earnings(d.states(as_of), d.pricing())


def weekly_settlement(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Delivery pay against cash collected, per week, courier and restaurant."""
    d = Delivery(spark, root)
    details = d.job_details
    return report_ops.weekly_settlement(d.states(as_of), details, d.pricing())


def job_lifecycle_durations(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Accept, collect and deliver times of delivered jobs per zone and day."""
    d = Delivery(spark, root)
    return report_ops.job_lifecycle_durations(d.states(as_of), d.restaurant_places)


def daily_area_kpis(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Volume, outcomes and cash to collect per zone and day."""
    d = Delivery(spark, root)
    details = d.job_details
    return report_ops.daily_area_kpis(d.states(as_of), details, d.restaurant_places)


def delivery_time_quantiles(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Approximate delivery-time percentiles per zone."""
    d = Delivery(spark, root)
    return report_ops.delivery_time_quantiles(d.states(as_of), d.restaurant_places)


def claim_latency(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Seconds from job creation to the winning claim per zone and hour."""
    d = Delivery(spark, root)
    jobs = d.job_core.filter(F.col("create_time") <= F.lit(as_of))
    first = job_ops.first_claims(job_ops.eligible_claims(d.resolved_claims, jobs, as_of))
    return report_ops.claim_latency(jobs, first, d.restaurant_places)


def zone_handover_flows(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Delivered jobs per restaurant zone, drop-off zone and hour."""
    d = Delivery(spark, root)
    return report_ops.zone_handover_flows(d.states(as_of), d.restaurant_places)


def courier_utilisation(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Seen minutes, minutes on a job and the busy share per courier and day."""
    d = Delivery(spark, root)
    pings = (
        d.table("courier_pings")
        .filter(F.col("coordinates").isNotNull())
        .join(location_ops.known_drivers(d.table("couriers")), "driver_id", "left_semi")
        .select("driver_id", "captured")
    )
    return report_ops.courier_utilisation(pings, d.states(as_of), as_of)


def distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per drop-off zone and day."""
    return report_ops.distinct_customers(Delivery(spark, root).jobs)


def top_accounts_approx(spark: SparkSession, root: str, least_share: float = 0.01) -> DataFrame:
    """Accounts with more than a hundredth of the whole request log."""
    return report_ops.heavy_accounts(Delivery(spark, root).table("delivery_requests"), least_share)


def restaurant_demand_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top restaurants by jobs per zone and week."""
    return report_ops.restaurant_demand_ranking(Delivery(spark, root).jobs_area, k)


def expected_volume(
    spark: SparkSession, root: str, start: date = date(2025, 4, 28), end: date = date(2025, 5, 5), scale: float = 1.0
) -> DataFrame:
    """Capacity plan: expected jobs per zone and day."""
    d = Delivery(spark, root)
    onboarded = intake_ops.restaurant_onboarding(d.table("restaurants"), d.index)
    return report_ops.expected_volume(onboarded, start, end, scale)


def coverage_replay(spark: SparkSession, root: str, day: date = date(2025, 4, 27)) -> DataFrame:
    """The hotspot map at minute 30 of every hour of a day. All 24 moments
    read one fold of the job history and one pass over the day's pings."""
    d = Delivery(spark, root)
    start = datetime(day.year, day.month, day.day)
    moments = [start + timedelta(hours=h, minutes=30) for h in range(24)]
    return coverage_moments(d, moments).select("as_of", "area_id", "amount_of_drivers_needed", "coverage")


def customer_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """The customers of all requests, with their zone or why they are refused."""
    d = Delivery(spark, root)
    return customer_ops.onboard_customers(d.table("delivery_requests"), d.index).select("customer_id", "n_requests", "area_id", "reject_reason")


def rating_report(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Ratings of couriers and restaurants from the feedback on their jobs."""
    d = Delivery(spark, root)
    return customer_ops.rating_report(customer_ops.rated_jobs(d.table("courier_feedback"), d.table("restaurant_feedback"), d.states(as_of)))


# --- maintenance ----------------------------------------------------------------------


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read every source table with its declared schema; counts per table."""
    return table_source.typed_table_scan(spark, root)


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Key, length, range and reference violations across all tables."""
    d = Delivery(spark, root)
    return maint_ops.constraint_report({name: d.table(name) for name in TABLES})


def cascade_delete(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Delete inactive couriers unless jobs still reference them."""
    d = Delivery(spark, root)
    couriers = d.table("couriers")
    inactive = couriers.filter(~F.col("active")).select("driver_id").distinct()
    return maint_ops.cascade_delete(couriers, inactive, d.states(as_of), d.positions(as_of))


def bulk_append(
    spark: SparkSession, root: str, target_as_of: datetime = LOADED_UNTIL, as_of: datetime = END
) -> DataFrame:
    """Append accepted jobs missing from the job table of an earlier moment,
    with column defaults; existing ids are skipped."""
    d = Delivery(spark, root)
    target = d.states(target_as_of)
    staged = d.jobs.filter(F.col("create_time") <= F.lit(as_of)).select("job_id", "restaurant_id", "create_time")
    appended, _skipped = maint_ops.append_rows(target, staged, "job_id")
    return appended


def load_high_water_mark(spark: SparkSession, root: str, loaded_until: datetime = LOADED_UNTIL) -> DataFrame:
    """Latest loaded request time that also appears in the staging data."""
    req = Delivery(spark, root).table("delivery_requests")
    loaded = req.filter(F.col("received_at") <= F.lit(loaded_until))
    return maint_ops.load_high_water_mark(req, loaded)


def staged_request_load(
    spark: SparkSession, root: str, as_of: datetime = datetime(2025, 4, 28), loaded_until: datetime = LOADED_UNTIL
) -> DataFrame:
    """Staged requests not yet loaded, copy for copy."""
    req = Delivery(spark, root).table("delivery_requests")
    loaded = req.filter(F.col("received_at") <= F.lit(loaded_until))
    return maint_ops.incremental_load(req, loaded, as_of)


def courier_sample(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Reproducible sample of exactly n couriers."""
    return maint_ops.courier_sample(Delivery(spark, root).table("couriers"), n, seed)


