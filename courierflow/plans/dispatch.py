"""Query plans over one folder of delivery tables: areas, intake, job
states, positions and dispatch. Each function takes (spark, root) and
returns the result DataFrame with the documented defaults."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import areas as area_ops
from courierflow.operators import coverage as coverage_ops
from courierflow.operators import dispatch as dispatch_ops
from courierflow.operators import forecasts as forecast_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators import locations as location_ops
from courierflow.operators.nearest import nearest_open_jobs as knn
from courierflow.plans.catalog import DISPATCH, END, Delivery

# --- zones and placement ------------------------------------------------------


def area_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse submitted zones; reject malformed polygons and repeated names."""
    return Delivery(spark, root).ingested_areas


def area_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Name and canonical WKT of each accepted zone, for map display."""
    return area_ops.area_polygons(Delivery(spark, root).areas)


def area_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centroid of each accepted zone."""
    return area_ops.area_centroids(Delivery(spark, root).areas)


def restaurant_areas(spark: SparkSession, root: str) -> DataFrame:
    """Zone of every restaurant's point (lowest containing zone) and the
    number of zones containing it."""
    return Delivery(spark, root).restaurant_places.select("restaurant_id", "x", "y", "area_id", "n_matches")


def dropoff_areas(spark: SparkSession, root: str) -> DataFrame:
    """Zone of every request's drop-off point."""
    d = Delivery(spark, root)
    return intake_ops.dropoff_places(d.table("delivery_requests"), d.index).select(
        "request_id", "x", "y", "area_id", "n_matches"
    )


def request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Validate flat requests into jobs; rejects carry their reason."""
    return Delivery(spark, root).intake.select(*intake_ops.INTAKE_COLUMNS)


def restaurant_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Onboard restaurants; refuse bad points and points already taken."""
    d = Delivery(spark, root)
    return intake_ops.restaurant_onboarding(d.table("restaurants"), d.index).select(
        "restaurant_id", "email", "status", "address_id", "area_id"
    )


def restaurant_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every onboarded restaurant with its point and street."""
    from courierflow.functions.wkt import point_wkt

    d = Delivery(spark, root)
    ob = intake_ops.restaurant_onboarding(d.table("restaurants"), d.index).filter(F.col("status") == "accepted")
    return ob.select("restaurant_id", "name", "street", "x", "y", point_wkt(F.col("x"), F.col("y")).alias("point_wkt"))


def entity_locations(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of restaurants, courier homes and job drop-offs."""
    d = Delivery(spark, root)
    parts = []
    for entity, table, id_col, wkt_col in (
        ("restaurant", "restaurants", "restaurant_id", "map_point_wkt"),
        ("courier", "couriers", "driver_id", "home_point_wkt"),
        ("job", "delivery_requests", "request_id", "map_point_wkt"),
    ):
        t = intake_ops.with_point(d.table(table).dropDuplicates([id_col]), wkt_col)
        parts.append(
            t.filter(F.col("x").isNotNull()).select(F.lit(entity).alias("entity"), F.col(id_col).alias("id"), "x", "y")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def courier_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """One user per account email and one driver row per courier."""
    return intake_ops.courier_onboarding(Delivery(spark, root).table("couriers"))


def account_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve emails typed on requests and claims to restaurants or couriers."""
    d = Delivery(spark, root)
    return intake_ops.account_resolution(
        d.table("delivery_requests"), d.table("courier_claims"), d.table("restaurants"), d.table("couriers")
    )


def records_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The requests named by the ids the claims refer to."""
    d = Delivery(spark, root)
    return intake_ops.records_by_id(d.table("delivery_requests"), d.table("courier_claims"))


# --- job states and positions ---------------------------------------------------


def claim_acceptance(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Decide every claim: first eligible claim wins, and its driver's retries."""
    d = Delivery(spark, root)
    return job_ops.claim_acceptance(d.resolved_claims, d.jobs, as_of)


def job_state_fold(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Current status, driver and step times of every job."""
    return Delivery(spark, root).states(as_of).select(
        "job_id", "restaurant_id", "driver_id", "status_id", "create_time", "pickup_time", "start_time",
        "payload_collected_time", "end_time",
    )


def courier_location_upsert(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Last known position of every courier."""
    return Delivery(spark, root).positions(as_of)


def job_pricing(spark: SparkSession, root: str, hourly_rate: float = 10.0) -> DataFrame:
    """Worth of each job from its latest usable travel quote."""
    return Delivery(spark, root).pricing(hourly_rate)


# --- dispatch -----------------------------------------------------------------


def pending_by_area(spark: SparkSession, root: str, as_of: datetime = DISPATCH) -> DataFrame:
    """Pending jobs per restaurant zone, whatever their age."""
    d = Delivery(spark, root)
    return dispatch_ops.pending_by_area(d.states(as_of), d.restaurant_places, d.areas)


def couriers_by_area(spark: SparkSession, root: str, as_of: datetime = DISPATCH, period_min: int = 20) -> DataFrame:
    """Couriers recently seen inside each zone."""
    d = Delivery(spark, root)
    return dispatch_ops.couriers_by_area(d.positions(as_of, period_min), d.index, d.areas, as_of, period_min)


def inbound_by_area(spark: SparkSession, root: str, as_of: datetime = DISPATCH, period_min: int = 20) -> DataFrame:
    """Jobs recently collected and heading into each drop-off zone."""
    d = Delivery(spark, root)
    collected = d.table("job_events").where("status_id = 3").where(_within(as_of, period_min, "event_time"))
    return dispatch_ops.inbound_by_area(d.states_of(d.requests_with(collected), as_of), d.areas, as_of, period_min)


def coverage_map(
    spark: SparkSession, root: str, as_of: datetime = DISPATCH, period_min: int = 20, weight: float = 0.8
) -> DataFrame:
    """Hotspot map: couriers still needed per zone with a current forecast."""
    d = Delivery(spark, root)
    return coverage_for(d, as_of, period_min, weight)


def coverage_for(d: Delivery, as_of: datetime, period_min: int = 20, weight: float = 0.8) -> DataFrame:
    return coverage_moments(d, [as_of], period_min, weight).drop("as_of")


def coverage_moments(d: Delivery, moments: list[datetime], period_min: int = 20, weight: float = 0.8) -> DataFrame:
    """The coverage map at each moment, from one job-history fold."""
    stored = forecast_ops.stored_forecasts(forecast_ops.prediction_append(None, d.table("area_forecasts")))
    return coverage_of_forecasts(d, coverage_ops.forecasts_in_force(stored, moments), moments, period_min, weight)


def coverage_of_forecasts(
    d: Delivery, in_force: DataFrame, moments: list[datetime], period_min: int = 20, weight: float = 0.8
) -> DataFrame:
    """The coverage map for given forecasts (as_of, area_id, predicted_value)."""
    until = max(moments)
    job_counts = coverage_ops.job_counts_at(d.history(until), d.restaurant_places, moments, period_min)
    pings = (
        d.table("courier_pings")
        .filter(F.col("coordinates").isNotNull())
        .join(location_ops.known_drivers(d.table("couriers")), "driver_id", "left_semi")
        .select("driver_id", "ping_id", F.col("coordinates.x").alias("x"), F.col("coordinates.y").alias("y"), "captured")
    )
    drivers = coverage_ops.couriers_at(pings, d.index, moments, period_min)
    return coverage_ops.coverage_at(
        in_force,
        job_counts,
        drivers,
        area_ops.area_centroids(d.areas),
        area_ops.area_polygons(d.areas),
        period_min,
        weight,
    )


def _within(as_of: datetime, minutes: int, column: str):
    """``column`` lies in the last minutes before as_of; a condition that reaches the scan."""
    return (F.col(column) > F.lit(as_of - timedelta(minutes=minutes))) & (F.col(column) <= F.lit(as_of))


def _busy(d: Delivery, as_of: datetime, minutes: int) -> DataFrame:
    """A job can only have started when a courier claimed it or an override set one, so
    jobs without such a row in the last minutes are left out from the start."""
    claims = d.table("courier_claims").where(_within(as_of, minutes, "claimed_at"))
    overrides = d.table("job_events").where("is_override").where(_within(as_of, minutes, "event_time"))
    return dispatch_ops.busy_couriers(d.states_of(d.requests_with(claims, overrides), as_of), as_of, minutes)


def busy_couriers(spark: SparkSession, root: str, as_of: datetime = DISPATCH, minutes: int = 60) -> DataFrame:
    """Couriers holding an active job started recently."""
    return _busy(Delivery(spark, root), as_of, minutes)


def idle_couriers(
    spark: SparkSession, root: str, as_of: datetime = DISPATCH, seen_min: int = 20, busy_min: int = 60
) -> DataFrame:
    """Couriers seen recently who are not on a recent active job."""
    d = Delivery(spark, root)
    return dispatch_ops.idle_couriers(d.positions(as_of, seen_min), _busy(d, as_of, busy_min), as_of, seen_min)


def _open_jobs(d: Delivery, as_of: datetime, max_age_min: int) -> DataFrame:
    recent = d.table("delivery_requests").where(_within(as_of, max_age_min, "requested_at"))
    pending = d.states_of(recent, as_of).filter(F.col("status_id") == 1)
    places = d.restaurant_places.filter(F.col("x").isNotNull()).select(
        "restaurant_id", F.col("x").alias("rx"), F.col("y").alias("ry")
    )
    return pending.join(places, "restaurant_id").select("job_id", "restaurant_id", "rx", "ry", "dropoff_area_id")


def nearest_open_jobs(
    spark: SparkSession, root: str, as_of: datetime = DISPATCH, k: int = 5, max_age_min: int = 10
) -> DataFrame:
    """For every courier position, the k nearest recent pending jobs."""
    d = Delivery(spark, root)
    return knn(d.positions(as_of), _open_jobs(d, as_of, max_age_min), k)


def dispatch_board(
    spark: SparkSession, root: str, as_of: datetime = DISPATCH, k: int = 3, max_age_min: int = 30
) -> DataFrame:
    """Each idle courier with its nearest open jobs and where they go."""
    d = Delivery(spark, root)
    positions = d.positions(as_of, 20).join(_busy(d, as_of, 60), "driver_id", "left_anti")
    jobs = _open_jobs(d, as_of, max_age_min).checkpoint()
    return knn(positions, jobs, k).join(jobs.select("job_id", "dropoff_area_id"), "job_id", "left").select(
        "driver_id", "rank", "job_id", "distance", "dropoff_area_id"
    )


def courier_active_jobs(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Number of jobs each courier currently holds."""
    d = Delivery(spark, root)
    return dispatch_ops.courier_active_jobs(d.states(as_of), d.table("couriers"))


def pending_due_count(
    spark: SparkSession, root: str, as_of: datetime = DISPATCH, before_min: int = 10, after_min: int = 30
) -> DataFrame:
    """Pending jobs due for pickup around now."""
    d = Delivery(spark, root)
    pickup = F.timestamp_add("MINUTE", F.col("pickup_in_min"), F.col("requested_at"))
    earliest, latest = as_of - timedelta(minutes=before_min), as_of + timedelta(minutes=after_min)
    due = d.table("delivery_requests").where(pickup.between(F.lit(earliest), F.lit(latest)))
    return dispatch_ops.pending_due_count(d.states_of(due, as_of), as_of, before_min, after_min)


def stalled_jobs(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Jobs over the time limit of their current state."""
    return dispatch_ops.stalled_jobs(Delivery(spark, root).states(as_of), as_of)


def rejected_pings(spark: SparkSession, root: str, as_of: datetime = END) -> DataFrame:
    """Pings of drivers the roster does not know."""
    d = Delivery(spark, root)
    return location_ops.rejected_pings(d.table("courier_pings"), d.table("couriers"), as_of)
