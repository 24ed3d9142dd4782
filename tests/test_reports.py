"""Sketch-based reports stay within their stated error of exact answers."""

import math
import os

from pyspark.sql import functions as F

from courierflow.functions.text import digits_only, normalize_email
from courierflow.plans import operations
from courierflow.plans.catalog import Delivery


def test_distinct_customers_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.area_id, r.day): (r.n_jobs, r.customers) for r in operations.distinct_customers_approx(spark, root).collect()}
    jobs = Delivery(spark, root).jobs.filter(F.col("dropoff_area_id").isNotNull())
    exact = jobs.groupBy(F.col("dropoff_area_id").alias("area_id"), F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(digits_only(F.col("mobile_number"))).alias("c")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        n, est = got[(r.area_id, r.day)]
        assert n == r.n
        assert est == r.c if r.c < 100 else abs(est - r.c) <= 0.05 * r.c


def test_quantiles_within_one_percent_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    d = Delivery(spark, root)
    got = {r.area_id: r for r in operations.delivery_time_quantiles(spark, root).collect()}
    states = d.states().filter((F.col("status_id") == 4) & F.col("end_time").isNotNull())
    secs = states.join(d.restaurant_places.select("restaurant_id", "area_id"), "restaurant_id").filter(
        F.col("area_id").isNotNull()
    ).select("area_id", (F.unix_timestamp("end_time") - F.unix_timestamp("create_time")).alias("s"))
    per_area = {}
    for r in secs.collect():
        per_area.setdefault(r.area_id, []).append(r.s)
    assert set(per_area) == set(got)
    for area, values in per_area.items():
        values.sort()
        n = len(values)
        assert got[area].n_delivered == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[area].p50_s), (0.9, got[area].p90_s), (0.99, got[area].p99_s)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= slack


def test_top_accounts_cover_heavy_and_exclude_light(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = operations.top_accounts_approx(spark, root).collect()
    req = Delivery(spark, root).table("delivery_requests")
    total = req.count()
    exact = {r.e: r.n for r in req.groupBy(normalize_email(F.col("account_email")).alias("e")).agg(F.count(F.lit(1)).alias("n")).collect()}
    emails = {r.email for r in out}
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    heavy = {e for e, n in exact.items() if n > 0.01 * total}
    assert len(heavy) > 20 and emails == heavy
    assert all(exact[r.email] >= 0.005 * total for r in out)
    assert all(abs(r.n_requests - exact[r.email]) <= 0.001 * total for r in out)


def _odd_folder(data_root):
    for candidate in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


def _claim_latency_matches_exact_waits(spark, root):
    from compare import duckdb_rows
    from courierflow.plans.reference_sql import CLAIM_WAITS

    got = {(r.area_id, r.created_hour): r for r in operations.claim_latency(spark, root).collect()}
    want = duckdb_rows(root, CLAIM_WAITS)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        key = (int(rec.area_id), rec.created_hour.to_pydatetime().replace(tzinfo=None))
        row = got[key]
        assert (row.n_jobs, row.n_claimed) == (rec.n_jobs, rec.n_claimed)
        waits = [int(w) for w in rec.waits]
        if not waits:
            assert row.avg_claim_s is None and row.p50_claim_s is None and row.p90_claim_s is None
            continue
        assert math.isclose(row.avg_claim_s, rec.avg_claim_s, rel_tol=1e-9, abs_tol=1e-6)
        n = len(waits)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50_claim_s), (0.9, row.p90_claim_s)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(waits) if w == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= slack


def test_claim_latency_counts_exact_and_percentiles_within_one_percent_rank(spark, data_root):
    _claim_latency_matches_exact_waits(spark, os.path.join(data_root, "sf0.01"))


def test_claim_latency_on_tables_with_nulls_and_repeats(spark, data_root):
    odd = _odd_folder(data_root)
    if odd is None:
        return
    _claim_latency_matches_exact_waits(spark, odd)


def test_courier_utilisation_hand_worked(spark):
    from datetime import datetime as dt

    from courierflow.operators.reports import courier_utilisation

    # Made-up pings and job states for three couriers around hour and day boundaries.
    pings = spark.createDataFrame(
        [
            (1, dt(2025, 1, 1, 10, 59, 30)), (1, dt(2025, 1, 1, 10, 59, 50)), (1, dt(2025, 1, 1, 11, 0, 10)),
            (1, dt(2025, 1, 1, 11, 30, 0)), (1, dt(2025, 1, 1, 11, 59, 59)), (1, dt(2025, 1, 1, 12, 0, 30)),
            (1, dt(2025, 1, 1, 11, 30, 0)),
            (2, dt(2024, 12, 31, 23, 59, 0)), (2, dt(2025, 1, 1, 0, 0, 30)),
            (3, dt(2025, 1, 1, 9, 0, 0)),
        ],
        "driver_id long, captured timestamp",
    )
    states = spark.createDataFrame(
        [
            (1, 4, dt(2025, 1, 1, 10, 59, 40), None, dt(2025, 1, 1, 11, 0, 0), None),
            (1, 2, dt(2025, 1, 1, 11, 30, 30), None, None, None),
            (1, 5, dt(2025, 1, 1, 11, 0, 5), None, None, dt(2025, 1, 1, 11, 0, 30)),
            (2, 4, dt(2024, 12, 31, 23, 58, 0), None, dt(2025, 1, 1, 0, 1, 0), None),
            (3, 2, dt(2025, 1, 1, 6, 0, 0), None, None, None),  # never collected: over at 8:00
            (3, 3, dt(2025, 1, 1, 5, 0, 0), dt(2025, 1, 1, 6, 30, 0), None, None),
            (None, 3, dt(2025, 1, 1, 9, 0, 0), None, None, None),
        ],
        "driver_id long, status_id int, start_time timestamp, payload_collected_time timestamp, end_time timestamp, "
        "closed_time timestamp",
    )
    got = {
        (r.driver_id, str(r.day)): (r.seen_minutes, r.busy_minutes, r.utilisation)
        for r in courier_utilisation(pings, states, dt(2025, 1, 1, 12, 0, 0)).collect()
    }
    assert got == {
        (1, "2025-01-01"): (4, 4, 1.0),
        (2, "2024-12-31"): (1, 1, 1.0),
        (2, "2025-01-01"): (1, 1, 1.0),
        (3, "2025-01-01"): (1, 0, 0.0),
    }
