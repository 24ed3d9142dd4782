"""Customers with their addresses from the details typed on requests, and the
ratings that follow from their feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.operators.intake import with_point
from courierflow.operators.placement import AreaIndex
from courierflow.schemas import LENGTH_LIMITS

TYPED = ["first_name", "last_name", "mobile_number", "street"]


def onboard_customers(requests: DataFrame, index: AreaIndex) -> DataFrame:
    """One row per distinct customer: names, mobile number, street and drop-off point
    as typed, without spaces around them. ``customer_id`` is the lowest of the
    customer's requests, and ``address_id`` that of all customers at the address.

    ``reject_reason`` is 'bad_point' for an unreadable point, else 'too_long' for a
    text over its column's limit. Points are placed once per customer."""
    typed = with_point(requests, "map_point_wkt").select("request_id", *(F.trim(c).alias(c) for c in TYPED), "x", "y")
    customers = typed.groupBy(*TYPED, "x", "y").agg(F.min("request_id").alias("customer_id"), F.countDistinct("request_id").alias("n_requests"))
    limits = {column: most for table, column, most in LENGTH_LIMITS if table == "delivery_requests" and column in TYPED}
    too_long = F.greatest(*(F.coalesce(F.length(c) > most, F.lit(False)) for c, most in limits.items()))
    reason = F.when(F.col("x").isNull() | F.col("y").isNull(), "bad_point").when(too_long, "too_long")
    placed = index.place(customers).withColumn("reject_reason", reason)
    addresses = placed.where("reject_reason is null").groupBy("street", "x", "y").agg(F.min("customer_id").alias("address_id"))
    here = addresses.select(F.col("street").alias("_street"), F.col("x").alias("_x"), F.col("y").alias("_y"), "address_id")
    same = F.col("street").eqNullSafe(F.col("_street")) & (F.col("x") == F.col("_x")) & (F.col("y") == F.col("_y")) & F.col("reject_reason").isNull()
    linked = placed.join(here, same, "left")
    return linked.select("customer_id", "n_requests", F.when(F.col("reject_reason").isNull(), F.col("area_id")).alias("area_id"), "reject_reason", "address_id", *TYPED, "x", "y")


def customer_tables(onboarded: DataFrame) -> dict[str, DataFrame]:
    """Address and customer tables, linked by ``address_id``, and refused customers."""
    ok = onboarded.where("reject_reason is null")
    return {
        "customer_address": ok.where("customer_id = address_id").select("address_id", "street", F.struct("x", "y").alias("map_point"), "area_id"),
        "customer_list": ok.select("customer_id", "first_name", "last_name", "mobile_number", "address_id"),
        "refused_customers": onboarded.where("reject_reason is not null").select("customer_id", "reject_reason"),
    }


def rated_jobs(courier_feedback: DataFrame, restaurant_feedback: DataFrame, states: DataFrame) -> DataFrame:
    """``role, feedback_id, party_id, rating, comment, reject_reason`` of every distinct
    feedback row. The first reason that applies: 'bad_rating' outside 1 to 5,
    'unknown_job', or 'no_courier' for a job that nobody holds."""
    parties = states.select(F.col("job_id").alias("request_id"), "driver_id", "restaurant_id", F.lit(True).alias("known"))

    def rated(feedback: DataFrame, role: str, party: str, rating: str, comment: str) -> DataFrame:
        rows = feedback.dropDuplicates(["feedback_id"]).join(parties, "request_id", "left")
        reason = (
            F.when(~F.coalesce(F.col(rating).between(1, 5), F.lit(False)), "bad_rating")
            .when(F.col("known").isNull(), "unknown_job")
            .when(F.col(party).isNull(), "no_courier")
        )
        return rows.select(F.lit(role).alias("role"), "feedback_id", F.col(party).alias("party_id"), F.col(rating).alias("rating"), F.col(comment).alias("comment"), reason.alias("reject_reason"))

    couriers = rated(courier_feedback, "courier", "driver_id", "rating", "comment")
    return couriers.unionByName(rated(restaurant_feedback, "restaurant", "restaurant_id", "restaurant_rating", "restaurant_comment"))


def rating_report(rated: DataFrame) -> DataFrame:
    """Ratings per courier and restaurant: number, mean, those of 1 or 2, and comments."""
    return rated.where("reject_reason is null").groupBy("role", "party_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") <= 2).alias("n_low"),
        F.count_if(F.col("comment").rlike(r"\S")).alias("n_comments"),
    )
