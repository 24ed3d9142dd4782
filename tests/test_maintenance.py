"""Idempotent loads, first-write stores, appends with defaults, deletes,
remaps, samples, model upserts and the quality report."""

import os
from datetime import datetime as dt

from pyspark.sql import functions as F

from courierflow.operators import maintenance as maint_ops
from courierflow.plans import operations
from courierflow.plans.catalog import Delivery
from courierflow.schemas import LENGTH_LIMITS, REFERENCES, TABLES


def test_staged_load_counts_copies_and_reruns_add_nothing(spark):
    cols = "request_id long, account_email string, requested_at timestamp, received_at timestamp"
    t = dt(2025, 4, 1, 10)
    staged = spark.createDataFrame([(1, "a@x", t, t), (1, "a@x", t, t), (2, "a@x", dt(2025, 4, 1, 11), t)], cols)
    loaded = spark.createDataFrame([(9, "A@x ", t, t)], cols)
    first = maint_ops.incremental_load(staged, loaded, dt(2025, 4, 2))
    assert sorted(r.request_id for r in first.collect()) == [1, 1, 2]
    again = maint_ops.incremental_load(staged, loaded.unionByName(first), dt(2025, 4, 2))
    assert again.count() == 0


def test_staged_load_law_on_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    req = Delivery(spark, root).table("delivery_requests")
    loaded = req.filter(F.col("received_at") <= F.lit(dt(2025, 4, 21)))
    out = operations.staged_request_load(spark, root)
    assert out.count() > 0
    assert maint_ops.incremental_load(req, loaded.unionByName(out), dt(2025, 4, 28)).count() == 0


def test_bulk_append_fills_defaults_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, 5, dt(2025, 4, 1))], "job_id long, restaurant_id long, create_time timestamp")
    staged = spark.createDataFrame(
        [(1, 5, dt(2025, 4, 1)), (2, 6, dt(2025, 4, 2))], "job_id long, restaurant_id long, create_time timestamp"
    )
    added, skipped = maint_ops.append_rows(target, staged, "job_id")
    row = added.first()
    assert added.count() == 1 and skipped.count() == 1
    assert (row.job_id, row.status_id, row.driver_id, row.start_time, row.end_time) == (2, 1, None, None, None)
    again, _ = maint_ops.append_rows(target.unionByName(added.select(*target.columns)), staged, "job_id")
    assert again.count() == 0


def test_cascade_delete_keeps_referenced_couriers(spark):
    drivers = spark.createDataFrame([(1,), (2,), (3,)], "driver_id long")
    states = spark.createDataFrame([(10, 1), (11, None)], "job_id long, driver_id long")
    positions = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0)], "driver_id long, x double, y double")
    out = {r.driver_id: (r.referencing_jobs, r.deleted, r.positions_removed) for r in
           maint_ops.cascade_delete(drivers, drivers, states, positions).collect()}
    assert out == {1: (1, False, 0), 2: (0, True, 1), 3: (0, True, 0)}
    kept_drivers, kept_positions = maint_ops.apply_cascade_delete(drivers, positions, maint_ops.cascade_delete(drivers, drivers, states, positions))
    assert sorted(r.driver_id for r in kept_drivers.collect()) == [1]
    assert sorted(r.driver_id for r in kept_positions.collect()) == [1]


def test_remap_keeps_unmapped_and_null_ids(spark):
    child = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "row_id long, area_id long")
    mapping = spark.createDataFrame([(5, 1005)], "old_id long, new_id long")
    out = {r.row_id: r.area_id for r in maint_ops.remap_keys(child, "area_id", mapping).collect()}
    assert out == {1: 1005, 2: 6, 3: None}


def test_model_upsert_saved_state_wins_over_fresh_start(spark):
    schema = "area_id long, kind string, params map<string,double>, state array<double>, last_hour timestamp"
    saved = spark.createDataFrame(
        [(1, "k", {}, [1.0], dt(2025, 4, 1)), (2, "k", {}, [2.0], dt(2025, 4, 1)), (3, "k", {}, [3.0], None)], schema
    )
    updates = spark.createDataFrame(
        [(1, "k", {}, None, None), (2, "k", {}, [20.0], dt(2025, 4, 2)), (3, "k", {}, [30.0], dt(2025, 3, 1)),
         (4, "k", {}, None, None)],
        schema,
    )
    out = {r.area_id: r.state for r in maint_ops.model_state_upsert(saved, updates).collect()}
    assert out == {1: [1.0], 2: [20.0], 3: [30.0], 4: None}


def test_sample_is_reproducible_and_exact_size(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    a = [tuple(r) for r in operations.courier_sample(spark, root).orderBy("rank").collect()]
    b = [tuple(r) for r in operations.courier_sample(spark, root).orderBy("rank").collect()]
    assert a == b and len(a) == 10 and [r[1] for r in a] == list(range(1, 11))


def test_quality_report_lists_every_check(spark, data_root):
    out = operations.constraint_report(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(out) == len(TABLES) + len(LENGTH_LIMITS) + 4 + len(REFERENCES)
    by = {(r.table_name, r.rule, r.column_name): r.violations for r in out}
    assert by[("delivery_areas", "duplicate_key", "area_id")] == 0
    assert by[("delivery_requests", "duplicate_key", "request_id")] > 0
