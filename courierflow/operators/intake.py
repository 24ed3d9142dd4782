"""Onboarding and request intake: rosters and flat requests become typed,
linked rows, with rejects reported instead of dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions import wkt
from courierflow.functions.text import normalize_email
from courierflow.operators.placement import AreaIndex
from courierflow.sources.versions import write_version


def with_point(df: DataFrame, wkt_col: str, x: str = "x", y: str = "y") -> DataFrame:
    c = F.col(wkt_col)
    return df.withColumn(x, wkt.point_x(c)).withColumn(y, wkt.point_y(c))


def restaurant_places(restaurants: DataFrame, index: AreaIndex) -> DataFrame:
    """Every distinct restaurant with its parsed point and area (lowest
    containing area_id, plus the number of containing areas)."""
    r = with_point(restaurants.dropDuplicates(["restaurant_id"]), "map_point_wkt")
    return index.place(r)


def dropoff_places(requests: DataFrame, index: AreaIndex, distinct: bool = True) -> DataFrame:
    """Every distinct request with its drop-off point and area."""
    r = with_point(requests.dropDuplicates(["request_id"]) if distinct else requests, "map_point_wkt")
    return index.place(r)


def account_ids(entities: DataFrame, email_col: str, id_col: str) -> DataFrame:
    """Per normalised email: how many distinct ids own it, and the id when
    exactly one does. One row per email, so it joins without fan-out."""
    return (
        entities.select(normalize_email(F.col(email_col)).alias("email"), F.col(id_col).alias("_id"))
        .groupBy("email")
        .agg(F.countDistinct("_id").alias("n_matches"), F.min("_id").alias("_min_id"))
        .select("email", "n_matches", F.when(F.col("n_matches") == 1, F.col("_min_id")).alias("resolved_id"))
    )


def account_resolution(requests: DataFrame, claims: DataFrame, restaurants: DataFrame, couriers: DataFrame) -> DataFrame:
    """Resolve the emails typed on requests (to restaurants) and on claims (to
    couriers). Unknown emails resolve to nothing with n_matches 0."""
    parts = []
    for role, typed, owners, id_col in (
        ("restaurant", requests, restaurants, "restaurant_id"),
        ("driver", claims, couriers, "driver_id"),
    ):
        emails = typed.select(normalize_email(F.col("account_email")).alias("email")).distinct()
        owned = account_ids(owners, "account_email", id_col)
        parts.append(
            emails.join(owned, "email", "left").select(
                F.lit(role).alias("role"),
                "email",
                F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"),
                F.col("resolved_id").cast("bigint").alias("resolved_id"),
            )
        )
    return parts[0].unionByName(parts[1])


def request_intake(requests: DataFrame, restaurants: DataFrame, index: AreaIndex, distinct: bool = True) -> DataFrame:
    """Validate each distinct request and derive its pending job. With ``distinct``
    off, retries are left in, for streams that recognise them by other means.

    The first failing rule names the reject: unknown_account,
    ambiguous_account, bad_point, negative_lead, missing_payment. Accepted
    rows get job_id = request_id, the restaurant, create and pickup times and
    the drop-off area; the request's own columns ride along for later use.
    """
    owners = account_ids(restaurants, "account_email", "restaurant_id").select(
        F.col("email").alias("_email"), F.col("n_matches").alias("_n_owners"), F.col("resolved_id").alias("_owner")
    )
    placed = dropoff_places(requests, index, distinct).withColumn("_email", normalize_email(F.col("account_email")))
    j = placed.join(owners, "_email", "left")
    reason = (
        F.when(F.col("_n_owners").isNull(), F.lit("unknown_account"))
        .when(F.col("_n_owners") > 1, F.lit("ambiguous_account"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("bad_point"))
        .when(F.col("pickup_in_min") < 0, F.lit("negative_lead"))
        .when(F.col("payment_due").isNull(), F.lit("missing_payment"))
    )
    j = j.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return j.select(
        "request_id",
        F.when(ok, F.col("request_id")).alias("job_id"),
        F.when(ok, F.col("_owner")).alias("restaurant_id"),
        F.when(ok, F.col("requested_at")).alias("create_time"),
        F.when(ok, F.timestamp_add("MINUTE", F.col("pickup_in_min"), F.col("requested_at"))).alias("pickup_time"),
        F.when(ok, F.col("area_id")).alias("dropoff_area_id"),
        F.when(ok, F.lit(1)).alias("status_id"),
        "reject_reason",
        # request columns kept for reports; dropped by the query projection
        F.col("x").alias("dropoff_x"),
        F.col("y").alias("dropoff_y"),
        "street", "first_name", "last_name", "mobile_number", "tip_text", "payment_due", "prepaid",
        "package_size", "received_at", "account_email", "requested_at",
    )


INTAKE_COLUMNS = [
    "request_id", "job_id", "restaurant_id", "create_time", "pickup_time", "dropoff_area_id", "status_id",
    "reject_reason",
]


def intake_tables(intake: DataFrame) -> dict[str, DataFrame]:
    """The address, customer, job detail and job tables of accepted requests, and
    the rejected ones with their reason. Keys are the request id."""
    ok = intake.filter(F.col("reject_reason").isNull())
    point = F.struct(F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y"))
    return {
        "address": ok.select(
            F.col("job_id").alias("address_id"), "street", point.alias("map_point"), F.col("dropoff_area_id").alias("area_id")
        ),
        "customer": ok.select(
            F.col("job_id").alias("customer_id"), "first_name", "last_name", F.col("job_id").alias("address_id"), "mobile_number"
        ),
        "job_detail": ok.select(
            F.col("job_id").alias("job_detail_id"), "restaurant_id", F.col("job_id").alias("customer_id"), "tip_text", "prepaid",
            "payment_due", "create_time", F.col("pickup_time").alias("pickup_time_requested"), "package_size",
        ),
        "job": ok.select(
            "job_id", "restaurant_id", "create_time", F.lit(None).cast("bigint").alias("driver_id"), "status_id",
            F.lit(None).cast("timestamp").alias("start_time"), F.lit(None).cast("timestamp").alias("payload_collected_time"),
            F.lit(None).cast("timestamp").alias("end_time"),
        ),
        "rejected_requests": intake.filter(F.col("reject_reason").isNotNull()).select("request_id", "reject_reason"),
    }


def write_intake(intake: DataFrame, out: str) -> None:
    """Write the tables of :func:`intake_tables`, each as a new version, so a rerun
    over the same input writes the same rows again and adds none."""
    for name, rows in intake_tables(intake).items():
        write_version(rows, f"{out}/{name}")


def restaurant_onboarding(restaurants: DataFrame, index: AreaIndex) -> DataFrame:
    """Onboard each distinct restaurant: 'bad_point' when its point does not
    parse, 'address_taken' when a lower restaurant_id has exactly the same
    point, else 'accepted' with address_id = restaurant_id and its area."""
    placed = restaurant_places(restaurants, index)
    same_point = Window.partitionBy("x", "y")
    placed = placed.withColumn("_first", F.min("restaurant_id").over(same_point))
    status = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("bad_point"))
        .when(F.col("restaurant_id") > F.col("_first"), F.lit("address_taken"))
        .otherwise(F.lit("accepted"))
    )
    placed = placed.withColumn("status", status)
    ok = F.col("status") == "accepted"
    return placed.select(
        "restaurant_id",
        normalize_email(F.col("account_email")).alias("email"),
        "status",
        F.when(ok, F.col("restaurant_id")).alias("address_id"),
        F.when(ok, F.col("area_id")).alias("area_id"),
        "name", "street", "x", "y",
    )


def courier_onboarding(couriers: DataFrame) -> DataFrame:
    """One driver row per distinct courier, linked to one user per normalised
    email; the user id is the lowest driver_id sharing that email."""
    d = couriers.dropDuplicates(["driver_id"]).withColumn("email", normalize_email(F.col("account_email")))
    users = d.groupBy("email").agg(F.min("driver_id").alias("user_id"))
    return d.join(users, "email", "left").select(
        "driver_id", "user_id", "email", "first_name", "last_name", "active"
    )


def write_onboarding(couriers_onboarded: DataFrame, out: str) -> None:
    """User table with unique emails, and the driver table linked to it."""
    users = couriers_onboarded.groupBy("user_id", "email").agg(
        F.min_by("first_name", "driver_id").alias("first_name"), F.min_by("last_name", "driver_id").alias("last_name")
    )
    write_version(users, f"{out}/user")
    write_version(couriers_onboarded, f"{out}/driver")


def records_by_id(requests: DataFrame, ids: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Rows whose id is in a list given as a DataFrame (a semi join, so a long
    list never goes through the driver)."""
    wanted = ids.select(F.col(id_col).alias("request_id")).distinct()
    return (
        requests.dropDuplicates(["request_id"])
        .join(wanted, "request_id", "left_semi")
        .select("request_id", "account_email", "requested_at", "street")
    )
