"""Job lifecycle: claim decisions, the state fold, and pricing.

Job states start pending (1). A claim moves 1 to 2; an override sets 2
whatever the state; 3 needs 2, 4 needs 3, and 5 closes from 1-3. Nothing
returns a job to 1, so of all claims on a job only its first eligible one can
ever apply. Claims are therefore reduced per job by a partial (map-side)
aggregate before the fold, and only the job's handful of lifecycle events are
gathered and applied in time order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.structs import fields
from courierflow.functions.text import normalize_email
from courierflow.operators.intake import account_ids

CLAIM = 0  # step code of a claim in the fold
OVERRIDE = 9  # step code of an override event
NO_STEP = 1  # step code of an event that changes nothing
STEP = ("t", "kind", "id", "code", "driver_id")  # a step's fields, in sort order


def event_code() -> Column:
    """Step code of a recorded event. Only overrides and the statuses collected,
    delivered and closed change a job, whatever other numbers events carry."""
    status = F.col("status_id")
    return F.when(F.col("is_override"), OVERRIDE).when(status.isin(3, 4, 5), status).otherwise(NO_STEP)


def accepted_jobs(intake: DataFrame) -> DataFrame:
    """Accepted jobs with the columns the fold and reports need."""
    return intake.filter(F.col("reject_reason").isNull())


def resolved_claims(claims: DataFrame, couriers: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct claims (all with ``distinct`` off) with the single courier owning
    their email (NULL when no courier or several couriers own it)."""
    owners = account_ids(couriers, "account_email", "driver_id")
    c = (claims.dropDuplicates(["claim_id"]) if distinct else claims).withColumn("email", normalize_email(F.col("account_email")))
    return c.join(owners, "email", "left").select(
        "claim_id", "request_id", F.col("resolved_id").alias("driver_id"), "claimed_at"
    )


def eligible_claims(resolved: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Claims by a known courier on an accepted job, made between the job's
    creation and as_of (both inclusive)."""
    j = jobs.select(F.col("job_id").alias("request_id"), "create_time")
    return (
        resolved.filter(F.col("driver_id").isNotNull() & (F.col("claimed_at") <= F.lit(as_of)))
        .join(j, "request_id", "inner")
        .filter(F.col("claimed_at") >= F.col("create_time"))
    )


def first_claims(eligible: DataFrame) -> DataFrame:
    """Per job, the eligible claim that comes first (earliest time, then
    lowest claim id). A partial aggregate, so a job with very many claims
    costs no more than a job with one."""
    first = F.min(F.struct("claimed_at", "claim_id", "driver_id"))
    return eligible.groupBy(F.col("request_id").alias("job_id")).agg(first.alias("c")).select(
        "job_id", F.col("c.claimed_at").alias("claimed_at"), F.col("c.claim_id").alias("claim_id"),
        F.col("c.driver_id").alias("driver_id"),
    )


def claim_acceptance(resolved: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Decide each distinct claim: accepted when it is eligible and made by
    the driver of the job's winning (first eligible) claim."""
    eligible = eligible_claims(resolved, jobs, as_of)
    winners = first_claims(eligible).select(F.col("job_id").alias("request_id"), F.col("driver_id").alias("_winner"))
    flagged = eligible.select("claim_id", F.lit(True).alias("_eligible"))
    out = (
        resolved.join(flagged, "claim_id", "left")
        .join(winners, "request_id", "left")
        .select(
            "claim_id",
            "request_id",
            "driver_id",
            F.coalesce(F.col("_eligible") & (F.col("driver_id") == F.col("_winner")), F.lit(False)).alias("accepted"),
        )
    )
    return out


def _fold_step(state, s):
    status = state["status_id"]
    code = s["code"]
    t = s["t"]
    claim_applies = (code == CLAIM) & (status == 1)
    override = code == OVERRIDE
    collect = (code == 3) & (status == 2)
    deliver = (code == 4) & (status == 3)
    close = (code == 5) & status.isin(1, 2, 3)
    new_status = (
        F.when(claim_applies | override, F.lit(2))
        .when(collect, F.lit(3))
        .when(deliver, F.lit(4))
        .when(close, F.lit(5))
        .otherwise(status)
    )
    new_driver = (
        F.when(claim_applies, s["driver_id"])
        .when(override, F.coalesce(s["driver_id"], state["driver_id"]))
        .otherwise(state["driver_id"])
    )
    return fields(
        status_id=new_status,
        driver_id=new_driver,
        start_time=F.when(claim_applies | override, t).otherwise(state["start_time"]),
        payload_collected_time=F.when(collect, t).otherwise(state["payload_collected_time"]),
        end_time=F.when(deliver, t).otherwise(state["end_time"]),
        closed_time=F.when(close, t).when(~override, state["closed_time"]),
    )


def job_steps(jobs: DataFrame, first: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """The ordered inputs of the fold: each job's first eligible claim and its
    distinct recorded events up to as_of (events on unknown jobs dropped).
    Sort key: time, then claims before events, then id."""
    claim_steps = first.select(
        "job_id", F.col("claimed_at").alias("t"), F.lit(0).alias("kind"), F.col("claim_id").alias("id"),
        F.lit(CLAIM).alias("code"), "driver_id",
    )
    ev = (
        events.filter(F.col("event_time") <= F.lit(as_of))
        .dropDuplicates(["event_id"])
        .join(jobs.select(F.col("job_id").alias("request_id")), "request_id", "left_semi")
    )
    event_steps = ev.select(
        F.col("request_id").alias("job_id"), F.col("event_time").alias("t"), F.lit(1).alias("kind"),
        F.col("event_id").alias("id"),
        event_code().alias("code"),
        "driver_id",
    )
    return claim_steps.unionByName(event_steps)


def folded_state(steps: Column) -> Column:
    """State that an array of a job's steps leads to, whatever their order in it."""
    init = F.struct(
        F.lit(1).alias("status_id"),
        F.lit(None).cast("bigint").alias("driver_id"),
        F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("timestamp").alias("payload_collected_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        F.lit(None).cast("timestamp").alias("closed_time"),
    )
    return F.aggregate(F.array_sort(steps), init, _fold_step)


def fold_job_states(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Apply each job's steps in order, starting from pending with no driver."""
    per_job = steps.groupBy("job_id").agg(F.collect_list(F.struct(*STEP)).alias("steps"))
    folded = per_job.select("job_id", folded_state(F.col("steps")).alias("s"))
    carried = [c for c in ("dropoff_area_id",) if c in jobs.columns]
    j = jobs.select("job_id", "restaurant_id", "create_time", "pickup_time", *carried).join(folded, "job_id", "left")
    return j.select(
        "job_id",
        "restaurant_id",
        F.col("s.driver_id").alias("driver_id"),
        F.coalesce(F.col("s.status_id"), F.lit(1)).alias("status_id"),
        "create_time",
        "pickup_time",
        F.col("s.start_time").alias("start_time"),
        F.col("s.payload_collected_time").alias("payload_collected_time"),
        F.col("s.end_time").alias("end_time"),
        F.col("s.closed_time").alias("closed_time"),
        *carried,
    )


SNAPSHOT = (
    "array<struct<t:timestamp,status_id:int,driver_id:bigint,start_time:timestamp,"
    "payload_collected_time:timestamp,end_time:timestamp>>"
)


def fold_job_history(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Each job's state after every one of its steps, in order: one fold
    from which the state at any moment is read without refolding (the last
    snapshot at or before the moment). Rows: the job's own columns plus
    ``snaps`` (empty for a job without steps)."""
    per_job = steps.groupBy("job_id").agg(
        F.array_sort(F.collect_list(F.struct("t", "kind", "id", "code", "driver_id"))).alias("steps")
    )
    init = fields(
        state=fields(
            status_id=F.lit(1),
            driver_id=F.lit(None).cast("bigint"),
            start_time=F.lit(None).cast("timestamp"),
            payload_collected_time=F.lit(None).cast("timestamp"),
            end_time=F.lit(None).cast("timestamp"),
            closed_time=F.lit(None).cast("timestamp"),
        ),
        snaps=F.array().cast(SNAPSHOT),
    )

    def step(acc, s):
        new = _fold_step(acc["state"], s)
        snap = fields(
            t=s["t"], status_id=new["status_id"], driver_id=new["driver_id"], start_time=new["start_time"],
            payload_collected_time=new["payload_collected_time"], end_time=new["end_time"],
        )
        return fields(state=new, snaps=F.concat(acc["snaps"], F.array(snap)))

    history = per_job.select("job_id", F.aggregate("steps", init, step)["snaps"].alias("snaps"))
    carried = [c for c in ("dropoff_area_id",) if c in jobs.columns]
    j = jobs.select("job_id", "restaurant_id", "create_time", "pickup_time", *carried).join(history, "job_id", "left")
    return j.withColumn("snaps", F.coalesce(F.col("snaps"), F.array().cast(SNAPSHOT)))


def state_at(snaps, moment):
    """The job state (struct, NULL fields while pending) at ``moment``."""
    seen = F.filter(snaps, lambda x: x["t"] <= moment)
    return F.get(seen, F.size(seen) - 1)


def job_pricing(jobs: DataFrame, quotes: DataFrame, hourly_rate: float = 10.0) -> DataFrame:
    """Worth of each job from its latest usable travel quote:
    rate / 3600 * seconds, half up to cents. Unpriced (no usable quote, or
    above 999.99) jobs get 0.00 and priced = false."""
    usable = quotes.filter((F.lower(F.trim("outcome")) == "ok") & F.col("duration_s").isNotNull())
    latest = usable.groupBy(F.col("request_id").alias("job_id")).agg(
        F.max(F.struct("quoted_at", "quote_id", "duration_s")).alias("q")
    )
    j = jobs.select("job_id").join(latest, "job_id", "left")
    seconds = F.col("q.duration_s")
    rate = F.lit(hourly_rate).cast("decimal(10,4)")
    amount = F.round(rate * seconds.cast("decimal(12,0)") / F.lit(3600).cast("decimal(12,0)"), 2)
    fits = seconds.isNotNull() & (amount <= F.lit(999.99).cast("decimal(5,2)"))
    return j.select(
        "job_id",
        seconds.alias("seconds"),
        F.when(fits, amount.cast("decimal(5,2)")).otherwise(F.lit(0).cast("decimal(5,2)")).alias("estimated_worth"),
        F.coalesce(fits, F.lit(False)).alias("priced"),
    )
