"""Operational reports over job states: boards, courier pay and history,
service levels, daily KPIs, rankings and sketches."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.text import digits_only, normalize_email


def _seconds(start: str, end: str):
    return F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))


def active_job_board(
    states: DataFrame, intake: DataFrame, restaurant_places: DataFrame, statuses: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Everything a courier needs about each job in status 2 or 3."""
    active = states.filter(F.col("status_id").isin(2, 3))
    r = restaurant_places.select(
        "restaurant_id",
        F.col("name").alias("restaurant_name"),
        F.col("mobile_number").alias("restaurant_mobile"),
        F.col("street").alias("restaurant_street"),
        F.col("x").alias("restaurant_x"),
        F.col("y").alias("restaurant_y"),
    )
    req = intake.select(
        "job_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("mobile_number").alias("customer_mobile"),
        F.col("street").alias("dropoff_street"),
        "dropoff_x",
        "dropoff_y",
        "tip_text",
    )
    st = statuses.select("status_id", F.col("description").alias("status_text"))
    j = (
        active.join(r, "restaurant_id", "left")
        .join(req, "job_id", "left")
        .join(F.broadcast(st), "status_id", "left")
        .join(pricing.select("job_id", "estimated_worth"), "job_id", "left")
    )
    return j.select(
        "job_id", "driver_id", "status_id", "status_text", "pickup_time", "start_time", "payload_collected_time",
        "restaurant_name", "restaurant_mobile", "restaurant_street", "restaurant_x", "restaurant_y",
        "customer_first_name", "customer_last_name", "customer_mobile", "dropoff_street", "dropoff_x", "dropoff_y",
        "tip_text", "estimated_worth",
    )


def open_job_offers(states: DataFrame, intake: DataFrame, restaurant_places: DataFrame, pricing: DataFrame) -> DataFrame:
    """Offer card of every pending job whose restaurant point is known."""
    pending = states.filter(F.col("status_id") == 1)
    r = restaurant_places.filter(F.col("x").isNotNull()).select(
        "restaurant_id",
        F.col("name").alias("restaurant_name"),
        F.col("street").alias("restaurant_street"),
        F.col("x").alias("restaurant_x"),
        F.col("y").alias("restaurant_y"),
    )
    req = intake.select("job_id", F.col("street").alias("dropoff_street"), "dropoff_x", "dropoff_y", "package_size")
    j = pending.join(r, "restaurant_id").join(req, "job_id", "left").join(
        pricing.select("job_id", "estimated_worth"), "job_id", "left"
    )
    return j.select(
        "job_id", "restaurant_name", "restaurant_street", "restaurant_x", "restaurant_y", "dropoff_street",
        "dropoff_x", "dropoff_y", "pickup_time", "package_size", "estimated_worth",
    )


def finished_jobs(states: DataFrame) -> DataFrame:
    return states.filter(F.col("status_id") > 3)


def courier_stats(states: DataFrame, couriers: DataFrame, pricing: DataFrame) -> DataFrame:
    """Per distinct courier: finished jobs, seconds from start to end (a NULL
    end adds nothing) and summed worth; NULL totals without finished jobs."""
    done = finished_jobs(states).filter(F.col("driver_id").isNotNull()).join(
        pricing.select("job_id", "estimated_worth"), "job_id", "left"
    )
    g = done.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum(_seconds("start_time", "end_time")).alias("total_seconds"),
        F.sum("estimated_worth").alias("total_worth"),
    )
    return couriers.select("driver_id").distinct().join(g, "driver_id", "left").select(
        "driver_id",
        F.coalesce(F.col("n_jobs"), F.lit(0)).cast("bigint").alias("n_jobs"),
        F.when(F.col("n_jobs").isNotNull(), F.coalesce(F.col("total_seconds"), F.lit(0))).cast("bigint").alias(
            "total_seconds"
        ),
        F.when(F.col("n_jobs").isNotNull(), F.coalesce(F.col("total_worth"), F.lit(0))).cast("decimal(15,2)").alias(
            "total_worth"
        ),
    )


def courier_history(
    states: DataFrame, restaurant_places: DataFrame, pricing: DataFrame, offset: int = 0, count: int = 10
) -> DataFrame:
    """A page of each courier's finished jobs, newest job id first. The page
    limit runs per courier inside the window, before the shuffle output."""
    done = finished_jobs(states).filter(F.col("driver_id").isNotNull())
    w = Window.partitionBy("driver_id").orderBy(F.col("job_id").desc())
    page = done.withColumn("rank", F.row_number().over(w)).filter(
        (F.col("rank") > offset) & (F.col("rank") <= offset + count)
    )
    page = page.join(restaurant_places.select("restaurant_id", F.col("name").alias("restaurant_name")), "restaurant_id", "left")
    page = page.join(pricing.select("job_id", "estimated_worth"), "job_id", "left")
    return page.select(
        "driver_id", F.col("rank").cast("int"), "job_id", "status_id", "create_time", "start_time", "end_time",
        "restaurant_name", "estimated_worth",
    )


def courier_daily_earnings(states: DataFrame, pricing: DataFrame) -> DataFrame:
    """Per courier and UTC day of delivery: deliveries, worth and seconds."""
    d = states.filter((F.col("status_id") == 4) & F.col("driver_id").isNotNull() & F.col("end_time").isNotNull())
    d = d.join(pricing.select("job_id", "estimated_worth"), "job_id", "left")
    return d.groupBy("driver_id", F.to_date("end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.coalesce(F.sum("estimated_worth"), F.lit(0)).cast("decimal(15,2)").alias("total_worth"),
        F.coalesce(F.sum(_seconds("start_time", "end_time")), F.lit(0)).cast("bigint").alias("seconds_on_jobs"),
    )


def _with_area(states: DataFrame, restaurant_places: DataFrame) -> DataFrame:
    return states.join(restaurant_places.select("restaurant_id", "area_id"), "restaurant_id").filter(
        F.col("area_id").isNotNull()
    )


def weekly_settlement(states: DataFrame, jobs: DataFrame, pricing: DataFrame) -> DataFrame:
    """What couriers and restaurants owe each other per week of delivery: the restaurant
    owes the courier the job's worth, and the courier owes it the cash collected at the
    door. Each delivered job counts once for either party, with opposite balances."""
    delivered = states.filter("status_id = 4 and driver_id is not null and end_time is not null")
    money = jobs.select("job_id", F.when(F.col("prepaid"), 0).otherwise(F.col("payment_due")).alias("cash"))
    paid = delivered.join(money, "job_id").join(pricing.select("job_id", "estimated_worth"), "job_id")
    parties = F.array(
        F.struct(F.lit("courier").alias("role"), F.col("driver_id").alias("party_id"), F.lit(1).alias("sign")),
        F.struct(F.lit("restaurant").alias("role"), F.col("restaurant_id").alias("party_id"), F.lit(-1).alias("sign")),
    )
    rows = paid.select(F.date_trunc("week", "end_time").alias("week_start"), F.inline(parties), F.coalesce("cash", F.lit(0)).alias("cash"), F.col("estimated_worth").alias("worth"))
    sums = {"worth": F.sum("worth"), "cash": F.sum("cash"), "balance": F.sum((F.col("worth") - F.col("cash")) * F.col("sign"))}
    return rows.groupBy("week_start", "role", "party_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), *(total.cast("decimal(15,2)").alias(name) for name, total in sums.items())
    )


def job_lifecycle_durations(states: DataFrame, restaurant_places: DataFrame) -> DataFrame:
    """Service levels per restaurant area and day of creation."""
    d = states.filter(
        (F.col("status_id") == 4)
        & F.col("start_time").isNotNull()
        & F.col("payload_collected_time").isNotNull()
        & F.col("end_time").isNotNull()
    )
    d = _with_area(d, restaurant_places)
    return d.groupBy("area_id", F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg(_seconds("create_time", "start_time")).alias("avg_accept_s"),
        F.avg(_seconds("start_time", "payload_collected_time")).alias("avg_collect_s"),
        F.avg(_seconds("payload_collected_time", "end_time")).alias("avg_deliver_s"),
        F.max(_seconds("create_time", "end_time")).cast("bigint").alias("max_total_s"),
    )


def daily_area_kpis(states: DataFrame, intake: DataFrame, restaurant_places: DataFrame) -> DataFrame:
    """Volume, outcomes and cash to collect per restaurant area and day."""
    d = _with_area(states, restaurant_places).join(
        intake.select("job_id", "payment_due", "prepaid", "package_size"), "job_id", "left"
    )
    st = F.col("status_id")
    return d.groupBy("area_id", F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(st == 4, 1)).alias("n_delivered"),
        F.count(F.when(st == 5, 1)).alias("n_closed"),
        F.count(F.when(st == 1, 1)).alias("n_unassigned"),
        F.coalesce(F.sum(F.when(~F.col("prepaid"), F.col("payment_due"))), F.lit(0)).cast("decimal(15,2)").alias("cash_due"),
        F.avg("package_size").alias("avg_package_size"),
    )


def delivery_time_quantiles(states: DataFrame, restaurant_places: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of create-to-end seconds per area. The
    percentile sketch is a partial aggregate, so a hot area is summarised on
    the map side; its rank error is about n / accuracy."""
    d = _with_area(states.filter((F.col("status_id") == 4) & F.col("end_time").isNotNull()), restaurant_places)
    secs = _seconds("create_time", "end_time")
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_delivered"), q.alias("_q"))
    return g.select(
        "area_id", "n_delivered",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )


def claim_latency(jobs: DataFrame, first: DataFrame, restaurant_places: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Dispatch service level per restaurant area and hour of creation: jobs
    created, jobs with a winning claim (the first eligible one), and the mean,
    approximate p50 and p90 seconds from creation to that claim.

    ``first`` has one row per job (job_id, claimed_at), so the join adds no
    rows. The percentile sketch is a partial aggregate: a hot area-hour is
    summarised on the map side with rank error about n / accuracy."""
    j = _with_area(jobs.select("job_id", "restaurant_id", "create_time"), restaurant_places).join(
        first.select("job_id", "claimed_at"), "job_id", "left"
    )
    wait = _seconds("create_time", "claimed_at")
    g = j.groupBy("area_id", F.date_trunc("hour", F.col("create_time")).alias("created_hour")).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count("claimed_at").alias("n_claimed"),
        F.avg(wait).alias("avg_claim_s"),
        F.percentile_approx(wait, [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "area_id", "created_hour", "n_jobs", "n_claimed", "avg_claim_s",
        F.col("_q")[0].cast("bigint").alias("p50_claim_s"),
        F.col("_q")[1].cast("bigint").alias("p90_claim_s"),
    )


def zone_handover_flows(states: DataFrame, restaurant_places: DataFrame) -> DataFrame:
    """Delivered jobs per (restaurant area, drop-off area, hour of delivery):
    where couriers end up after their deliveries. ``states`` carries the
    job's ``dropoff_area_id``; jobs whose restaurant or drop-off lies in no
    area are left out. The distinct courier count is planned as a partial
    aggregate on (flow, courier) before the flow total, so a hot flow is
    combined on the map side."""
    delivered = states.filter(
        (F.col("status_id") == 4) & F.col("end_time").isNotNull() & F.col("dropoff_area_id").isNotNull()
    )
    d = _with_area(delivered, restaurant_places)
    return d.groupBy(
        F.col("area_id").alias("pickup_area_id"),
        "dropoff_area_id",
        F.date_trunc("hour", F.col("end_time")).alias("delivered_hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.countDistinct("driver_id").alias("n_couriers"),
        F.avg(_seconds("payload_collected_time", "end_time")).alias("avg_deliver_s"),
    )


def _bit(n):
    """2 ** n as a bigint, for a column n in 0..62."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int"))


def _hour_masks(minute_from, minute_to):
    """Per hour touched by the inclusive minute range: (hour, 60-bit mask of
    the range's minutes within that hour)."""
    hours = F.sequence(F.floor(minute_from / 60), F.floor(minute_to / 60))

    def piece(h):
        lo = F.greatest(minute_from, h * 60) - h * 60
        hi = F.least(minute_to, h * 60 + 59) - h * 60
        return F.struct(h.alias("h"), (_bit(hi + 1) - _bit(lo)).alias("m"))

    return F.transform(hours, piece)


#: A courier is taken to be done with a job so long after its last recorded step.
LONGEST_STEP_HOURS = 2


def courier_utilisation(pings: DataFrame, states: DataFrame, as_of: datetime) -> DataFrame:
    """Per courier and UTC day: minutes in which the courier was seen (at
    least one usable ping), how many of them overlap a job the courier held,
    and the busy share.

    A job is held from its start to its delivery. One that is still active (2 or
    3) counts until ``as_of``, but for no longer than ``LONGEST_STEP_HOURS`` after
    its last step: some deliveries are never recorded. One that was closed counts
    until then.
    Each (courier, hour) is reduced to two 60-bit minute masks by ``bit_or``,
    a partial aggregate: one of pinged minutes, one of held minutes. A
    courier that pings far more than others is combined on the map side, and
    the two sides join one row to one row on (courier, hour), so no pairs of
    pings and jobs are formed. ``pings``: driver_id, captured of known
    couriers with coordinates."""
    minute = F.floor(F.unix_timestamp("captured") / 60)
    seen = (
        pings.filter(F.col("captured") <= F.lit(as_of))
        .select("driver_id", minute.alias("_m"))
        .groupBy("driver_id", F.floor(F.col("_m") / 60).alias("h"))
        .agg(F.bit_or(_bit(F.col("_m") % 60)).alias("seen_mask"))
    )
    last_step = F.coalesce("payload_collected_time", "start_time")
    longest = last_step + F.make_interval(hours=F.lit(LONGEST_STEP_HOURS))
    over = F.when(F.col("status_id") == 4, F.col("end_time")).when(F.col("status_id") == 5, F.col("closed_time"))
    end = F.coalesce(over, F.least(F.lit(as_of), longest))
    held = states.filter(
        F.col("driver_id").isNotNull() & F.col("start_time").isNotNull() & F.col("status_id").isin(2, 3, 4, 5)
    ).select(
        "driver_id",
        F.floor(F.unix_timestamp("start_time") / 60).alias("_a"),
        F.floor((F.unix_timestamp(end) - 1) / 60).alias("_b"),
    ).filter(F.col("_b") >= F.col("_a"))
    held_masks = (
        held.select("driver_id", F.explode(_hour_masks(F.col("_a"), F.col("_b"))).alias("p"))
        .groupBy("driver_id", F.col("p.h").alias("h"))
        .agg(F.bit_or("p.m").alias("held_mask"))
    )
    j = seen.join(held_masks, ["driver_id", "h"], "left")
    busy = F.bit_count(F.col("seen_mask").bitwiseAND(F.coalesce(F.col("held_mask"), F.lit(0).cast("bigint"))))
    per_day = j.groupBy("driver_id", F.to_date(F.timestamp_seconds(F.col("h") * 3600)).alias("day")).agg(
        F.sum(F.bit_count("seen_mask")).cast("bigint").alias("seen_minutes"),
        F.sum(busy).cast("bigint").alias("busy_minutes"),
    )
    return per_day.withColumn("utilisation", F.col("busy_minutes") / F.col("seen_minutes"))


def distinct_customers(jobs: DataFrame) -> DataFrame:
    """Jobs and distinct customers (phone digits) per drop-off area and day. The
    distinct count works in two stages: each customer is first reduced to one row per
    group, so no group's customers come together before they are counted."""
    keyed = jobs.filter(F.col("dropoff_area_id").isNotNull()).select(
        F.col("dropoff_area_id").alias("area_id"), F.to_date("create_time").alias("day"),
        digits_only(F.col("mobile_number")).alias("_cust"),
    )
    return keyed.groupBy("area_id", "day").agg(F.count(F.lit(1)).alias("n_jobs"), F.countDistinct("_cust").alias("customers"))


def heavy_accounts(requests: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Accounts that send more than ``least_share`` of all rows, retries included. Counts
    per account are combined on the map side, so a hot account never lands whole on one
    task. At most 1 / ``least_share`` accounts are left to rank."""
    counts = requests.groupBy(normalize_email(F.col("account_email")).alias("email")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    total = requests.agg(F.count(F.lit(1)).alias("_total"))  # one row
    heavy = counts.join(F.broadcast(total)).filter(F.col("n_requests") > F.col("_total") * least_share)
    w = Window.orderBy(F.col("n_requests").desc(), F.col("email"))
    return heavy.select(F.row_number().over(w).cast("int").alias("rank"), "email", "n_requests")


def restaurant_demand_ranking(jobs_area: DataFrame, k: int = 5) -> DataFrame:
    """Top k restaurants by jobs per area and Monday-started week."""
    d = jobs_area.filter(F.col("area_id").isNotNull()).withColumn(
        "week_start", F.date_trunc("week", F.col("pickup_time"))
    )
    counts = d.groupBy("area_id", "week_start", "restaurant_id").agg(F.count(F.lit(1)).alias("n_jobs"))
    grp = Window.partitionBy("area_id", "week_start")
    ranked = counts.withColumn("_total", F.sum("n_jobs").over(grp)).withColumn(
        "rank", F.row_number().over(grp.orderBy(F.col("n_jobs").desc(), F.col("restaurant_id")))
    )
    return ranked.filter(F.col("rank") <= k).select(
        "area_id", "week_start", F.col("rank").cast("int"), "restaurant_id", "n_jobs",
        (F.col("n_jobs") / F.col("_total")).alias("share"),
    )


# Demand profile of the capacity plan: weekday weights, Monday first, and
# hour weights from 00:00 (they sum to 53.1).
WEEKDAY_WEIGHTS = [1.3, 1, 1.1, 1, 3.2, 4, 3]
HOUR_WEIGHTS = [3.7, 2.4, 1.7, 0.9, 0, 0, 0, 1, 1.2, 1.2, 1.5, 1.6, 1.8, 2, 2.1, 2.1, 2.2, 2.3, 3, 4, 4.7, 5, 4.6, 4.1]


def expected_volume(onboarded: DataFrame, start: date, end: date, scale: float = 1.0) -> DataFrame:
    """Expected jobs per area and day in [start, end): accepted restaurants
    of the area x weekday weight x summed hour weights x scale. The calendar
    is generated per area row from ``sequence``; the profile is an array
    literal indexed by weekday, so no join is needed."""
    hour_sum = round(sum(HOUR_WEIGHTS), 6)
    per_area = (
        onboarded.filter((F.col("status") == "accepted") & F.col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("restaurants"))
    )
    days = per_area.withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 DAY")))
    )
    weights = F.array(*[F.lit(float(w)) for w in WEEKDAY_WEIGHTS])
    return days.select(
        "area_id",
        "day",
        "restaurants",
        (F.col("restaurants") * F.get(weights, F.weekday("day")) * F.lit(hour_sum) * F.lit(scale)).alias("expected_jobs"),
    )
