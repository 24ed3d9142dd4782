"""Declared schemas of the source tables, and the defaults and limits that
maintenance jobs (bulk append, constraint report) read."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DoubleType()
MONEY = T.DecimalType(5, 2)
FORECAST = T.DecimalType(18, 6)

TABLES: dict[str, T.StructType] = {
    "delivery_areas": _s(("area_id", L), ("name", S), ("polygon_wkt", S), ("created_at", TS)),
    "job_statuses": _s(("status_id", I), ("description", S), ("next_step", S)),
    "restaurants": _s(
        ("restaurant_id", L), ("account_email", S), ("name", S), ("street", S), ("map_point_wkt", S),
        ("mobile_number", S), ("active", B), ("joined_at", TS),
    ),
    "couriers": _s(
        ("driver_id", L), ("account_email", S), ("first_name", S), ("last_name", S), ("mobile_number", S),
        ("active", B), ("home_street", S), ("home_point_wkt", S), ("joined_at", TS),
    ),
    "delivery_requests": _s(
        ("request_id", L), ("account_email", S), ("requested_at", TS), ("received_at", TS), ("street", S),
        ("map_point_wkt", S), ("first_name", S), ("last_name", S), ("mobile_number", S), ("tip_text", S),
        ("payment_due", MONEY), ("prepaid", B), ("pickup_in_min", I), ("package_size", I),
    ),
    "courier_claims": _s(("claim_id", L), ("request_id", L), ("account_email", S), ("claimed_at", TS)),
    "job_events": _s(
        ("event_id", L), ("request_id", L), ("driver_id", L), ("status_id", I), ("event_time", TS),
        ("is_override", B),
    ),
    "courier_pings": _s(("ping_id", L), ("driver_id", L), ("coordinates", POINT), ("captured", TS)),
    "route_quotes": _s(
        ("quote_id", L), ("request_id", L), ("duration_s", I), ("distance_m", I), ("outcome", S),
        ("quoted_at", TS),
    ),
    "area_forecasts": _s(
        ("forecast_id", L), ("area_id", L), ("start_hour", TS), ("predicted_value", FORECAST), ("written_at", TS),
    ),
    "model_runs": _s(("run_id", L), ("area_id", L), ("row_created", TS), ("in_progress", B)),
}

# Ratings of couriers, restaurants and customers, given per job.
FEEDBACK_TABLES: dict[str, T.StructType] = {
    "courier_feedback": _s(("feedback_id", L), ("request_id", L), ("rating", I), ("comment", S)),
    "restaurant_feedback": _s(
        ("feedback_id", L), ("request_id", L), ("restaurant_rating", I), ("customer_rating", I),
        ("restaurant_comment", S), ("customer_comment", S),
    ),
}

# The job table written by intake and by the state fold, with the defaults a
# bulk append fills for absent columns.
JOB = _s(
    ("job_id", L), ("restaurant_id", L), ("create_time", TS), ("driver_id", L), ("status_id", I),
    ("start_time", TS), ("payload_collected_time", TS), ("end_time", TS),
)
JOB_DEFAULTS = {
    "driver_id": None,
    "status_id": 1,
    "start_time": None,
    "payload_collected_time": None,
    "end_time": None,
}

# The stored model of one area: rule name, its settings, learned state (the
# trailing counts it needs) and the last hour it has seen.
MODEL = T.StructType([
    T.StructField("area_id", L),
    T.StructField("kind", S),
    T.StructField("params", T.MapType(S, D)),
    T.StructField("state", T.ArrayType(D)),
    T.StructField("last_hour", TS),
])

SERIES = _s(("area_id", L), ("start_hour", TS), ("count_of_jobs", L))
PREDICTIONS = _s(("area_id", L), ("start_hour", TS), ("predicted_value", FORECAST))

# Column length limits of the stored tables (characters).
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("restaurants", "street", 200),
    ("delivery_requests", "street", 200),
    ("restaurants", "name", 45),
    ("delivery_areas", "name", 45),
    ("couriers", "first_name", 45),
    ("couriers", "last_name", 45),
    ("delivery_requests", "first_name", 70),
    ("delivery_requests", "last_name", 70),
    ("restaurants", "account_email", 255),
    ("couriers", "account_email", 255),
    ("delivery_requests", "account_email", 255),
    ("restaurants", "mobile_number", 45),
    ("couriers", "mobile_number", 45),
    ("delivery_requests", "mobile_number", 45),
]

# Foreign keys checked by the constraint report: (child, column, parent, parent key).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("courier_claims", "request_id", "delivery_requests", "request_id"),
    ("job_events", "request_id", "delivery_requests", "request_id"),
    ("route_quotes", "request_id", "delivery_requests", "request_id"),
    ("job_events", "driver_id", "couriers", "driver_id"),
    ("courier_pings", "driver_id", "couriers", "driver_id"),
    ("area_forecasts", "area_id", "delivery_areas", "area_id"),
    ("model_runs", "area_id", "delivery_areas", "area_id"),
]

# Source tables whose rows belong to a request, and the tables that intake derives
# from it, with the column that holds its id.
REQUEST_ROWS: dict[str, str] = {
    **{child: column for child, column, parent, _ in REFERENCES if parent == "delivery_requests"},
    **dict.fromkeys(FEEDBACK_TABLES, "request_id"),
}
INTAKE_ROWS: dict[str, str] = {"job": "job_id", "job_detail": "job_detail_id", "customer": "customer_id", "address": "address_id"}
