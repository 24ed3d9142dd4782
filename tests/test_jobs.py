"""Claim decisions, the job-state fold and pricing on hand-built rows."""

from datetime import datetime as dt

from courierflow.operators import jobs as job_ops

JOB = "job_id long, restaurant_id long, create_time timestamp, pickup_time timestamp"
RESOLVED = "claim_id long, request_id long, driver_id long, claimed_at timestamp"
EVENTS = "event_id long, request_id long, driver_id long, status_id int, event_time timestamp, is_override boolean"
AS_OF = dt(2025, 4, 28)


def _fold(spark, jobs, claims, events, as_of=AS_OF):
    j = spark.createDataFrame(jobs, JOB)
    first = job_ops.first_claims(job_ops.eligible_claims(spark.createDataFrame(claims, RESOLVED), j, as_of))
    steps = job_ops.job_steps(j, first, spark.createDataFrame(events, EVENTS), as_of)
    return {r.job_id: r for r in job_ops.fold_job_states(j, steps).collect()}


def test_lifecycle_override_close_and_ordering(spark):
    def t(h, m):
        return dt(2025, 4, 1, h, m)

    jobs = [(i, 1, t(10, 0), t(10, 30)) for i in range(1, 7)]
    claims = [
        (1, 1, 7, t(10, 1)), (2, 1, 8, t(10, 2)),
        (3, 3, 7, t(10, 1)),
        (4, 5, 7, t(10, 5)),
        (5, 6, 7, t(9, 59)),
    ]
    events = [
        (1, 1, 7, 3, t(10, 10), False), (2, 1, 7, 4, t(10, 20), False),
        (3, 2, 7, 3, t(10, 10), False),
        (4, 3, 7, 3, t(10, 5), False), (5, 3, 7, 4, t(10, 6), False), (6, 3, 9, 2, t(11, 0), True),
        (7, 4, None, 5, t(10, 3), False),
        (8, 5, 7, 3, t(10, 5), False),
        (9, 99, 7, 3, t(10, 5), False),
        (10, 6, None, 2, t(10, 7), True),
    ]
    s = _fold(spark, jobs, claims, events)
    assert (s[1].status_id, s[1].driver_id, s[1].start_time, s[1].end_time) == (4, 7, t(10, 1), t(10, 20))
    assert (s[2].status_id, s[2].driver_id, s[2].payload_collected_time) == (1, None, None)
    assert (s[3].status_id, s[3].driver_id, s[3].start_time, s[3].end_time) == (2, 9, t(11, 0), t(10, 6))
    assert s[4].status_id == 5
    assert (s[5].status_id, s[5].payload_collected_time) == (3, t(10, 5))
    # a claim stamped before the job existed is not eligible; the override keeps a NULL driver unset
    assert (s[6].status_id, s[6].driver_id, s[6].start_time) == (2, None, t(10, 7))
    assert 99 not in s


def test_as_of_cuts_later_steps(spark):
    jobs = [(1, 1, dt(2025, 4, 1, 10), dt(2025, 4, 1, 10, 30)), (2, 1, dt(2025, 4, 2), dt(2025, 4, 2))]
    claims = [(1, 1, 7, dt(2025, 4, 1, 10, 1))]
    events = [(1, 1, 7, 3, dt(2025, 4, 1, 10, 10), False)]
    j = spark.createDataFrame(jobs, JOB).filter("create_time <= timestamp'2025-04-01 10:05:00'")
    first = job_ops.first_claims(job_ops.eligible_claims(spark.createDataFrame(claims, RESOLVED), j, dt(2025, 4, 1, 10, 5)))
    steps = job_ops.job_steps(j, first, spark.createDataFrame(events, EVENTS), dt(2025, 4, 1, 10, 5))
    out = {r.job_id: r.status_id for r in job_ops.fold_job_states(j, steps).collect()}
    assert out == {1: 2}


def test_claim_acceptance_winner_and_retries(spark):
    couriers = spark.createDataFrame(
        # made-up accounts for the test; two couriers share one address
        [(1, "Rider1@x.example "), (2, "rider2@x.example"), (3, "shared@x.example"), (4, "SHARED@x.example")],
        "driver_id long, account_email string",
    )
    claims = spark.createDataFrame(
        [
            (1, 10, "rider2@x.example", dt(2025, 4, 1, 10, 2)),
            (2, 10, "rider1@x.example", dt(2025, 4, 1, 10, 1)),
            (3, 10, "RIDER1@x.example", dt(2025, 4, 1, 10, 3)),
            (4, 10, "shared@x.example", dt(2025, 4, 1, 10, 0)),
            (5, 11, "rider1@x.example", dt(2025, 4, 1, 9, 0)),
            (6, 12, "rider1@x.example", dt(2025, 4, 1, 10, 0)),
            (6, 12, "rider1@x.example", dt(2025, 4, 1, 10, 0)),
            (7, 10, "r_der1@x.example", dt(2025, 4, 1, 10, 0)),
        ],
        "claim_id long, request_id long, account_email string, claimed_at timestamp",
    )
    jobs = spark.createDataFrame(
        [(10, 1, dt(2025, 4, 1, 9, 30), None), (11, 1, dt(2025, 4, 1, 9, 30), None)], JOB
    )
    resolved = job_ops.resolved_claims(claims, couriers)
    out = {r.claim_id: (r.driver_id, r.accepted) for r in job_ops.claim_acceptance(resolved, jobs, AS_OF).collect()}
    assert out == {1: (2, False), 2: (1, True), 3: (1, True), 4: (None, False), 5: (1, False), 6: (1, False), 7: (None, False)}


def test_pricing_half_up_trimmed_outcome_and_latest_quote(spark):
    jobs = spark.createDataFrame([(i, 1, None, None) for i in range(1, 6)], JOB)
    quotes = spark.createDataFrame(
        [
            (1, 1, 900, 1, "ok", dt(2025, 4, 1, 10)),
            (2, 2, 500, 1, "ok", dt(2025, 4, 1, 10)),
            (3, 2, 1000, 1, "OK ", dt(2025, 4, 1, 10, 1)),
            (4, 3, 27, 1, "ok", dt(2025, 4, 1, 10)),
            (5, 4, None, None, "no_route", dt(2025, 4, 1, 10)),
            (6, 5, 400000, 1, "ok", dt(2025, 4, 1, 10)),
        ],
        "quote_id long, request_id long, duration_s int, distance_m int, outcome string, quoted_at timestamp",
    )
    out = {r.job_id: (r.seconds, str(r.estimated_worth), r.priced) for r in job_ops.job_pricing(jobs, quotes, 10.0).collect()}
    assert out == {
        1: (900, "2.50", True), 2: (1000, "2.78", True), 3: (27, "0.08", True), 4: (None, "0.00", False),
        5: (400000, "0.00", False),
    }
