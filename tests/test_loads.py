"""Scheduled loads and deletions: reference SQL, resumption and reruns."""

import os
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from courierflow.plans import demand, dispatch, loads, operations, publish
from courierflow.plans.reference_sql_jobs import CUSTOMERS, DAILY_LOADS, PURGED_ROWS, RATINGS, SETTLEMENT
from courierflow.schemas import INTAKE_ROWS, REQUEST_ROWS, SERIES, TABLES
from courierflow.sources.ledger import Ledger
from courierflow.sources.versions import read_latest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_loads_and_purge_equal_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    for got, sql in ((loads.daily_request_load(spark, root), DAILY_LOADS), (loads.old_request_purge(spark, root), PURGED_ROWS)):
        got = spark_rows(got)
        assert diff(got, duckdb_rows(root, sql), list(got.columns)) is None


def test_loads_in_parts_equal_one_load(spark, data_root, tmp_path, monkeypatch):
    root, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "parts")
    loads.load_requests(spark, root, out, dt(2025, 3, 10))
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(Ledger, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        loads.load_requests(spark, root, out, dt(2025, 3, 12))  # stopped before it counts
    loads.load_requests(spark, root, out, dt(2025, 3, 11))
    report = rows(loads.load_requests(spark, root, out))
    assert report == rows(loads.load_requests(spark, root, out)) == rows(loads.load_requests(spark, root, out, dt(2025, 4, 1)))
    assert report == rows(loads.daily_request_load(spark, root))

    ledger = Ledger(spark, out)
    live = ledger.read("delivery_requests", TABLES["delivery_requests"])
    whole = spark.read.parquet(f"{root}/delivery_requests.parquet").dropDuplicates(["request_id"])
    assert rows(live) == rows(whole)
    assert rows(ledger.snapshot("hourly_demand", SERIES)) == rows(demand.hourly_demand_build(spark, root))
    intake = dispatch.request_intake(spark, root)
    accepted, rejected = intake.where("reject_reason is null"), intake.where("reject_reason is not null")
    assert rows(ledger.read("job", "job_id long, restaurant_id long")) == rows(accepted.select("job_id", "restaurant_id"))
    assert rows(ledger.read("rejected_requests", "request_id long, reject_reason string")) == rows(rejected.select("request_id", "reject_reason"))
    for name, key in INTAKE_ROWS.items():
        assert ledger.read(name, f"{key} long").count() == accepted.count()


def test_purge_follows_references_and_runs_again(spark, data_root, tmp_path):
    root, out, before = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"), dt(2025, 3, 31)
    publish.publish_intake(spark, root, out)
    publish.publish_series(spark, root, out)
    series = rows(read_latest(spark, f"{out}/hourly_demand"))
    first = {r.table_name: r for r in loads.purge_requests(spark, root, out, before).collect()}
    assert all(r.rows_deleted > 0 and r.rows_kept > 0 for r in first.values()) and len(first) == 6
    old = spark.read.parquet(f"{root}/delivery_requests.parquet").where(F.col("requested_at") < F.lit(before)).select(F.col("request_id").alias("id"))
    for name, key in {**REQUEST_ROWS, **INTAKE_ROWS, "delivery_requests": "request_id"}.items():
        left = read_latest(spark, f"{out}/{name}")
        assert left.count() > 0 and left.join(old, F.col(key) == F.col("id"), "left_semi").count() == 0
    again = {r.table_name: r for r in loads.purge_requests(spark, root, out, before).collect()}
    assert all(again[t].rows_deleted == 0 and again[t].rows_kept == r.rows_kept for t, r in first.items())
    assert rows(read_latest(spark, f"{out}/hourly_demand")) == series


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_customers_and_ratings_equal_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    for got, sql in ((operations.customer_onboarding(spark, root), CUSTOMERS), (operations.rating_report(spark, root), RATINGS)):
        got = spark_rows(got)
        assert len(got) and diff(got, duckdb_rows(root, sql), list(got.columns)) is None


def test_customer_and_rating_tables(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for _ in range(2):  # a rerun adds no rows
        publish.publish_customers(spark, root, out)
        customers, addresses = read_latest(spark, f"{out}/customer_list"), read_latest(spark, f"{out}/customer_address")
        refused = read_latest(spark, f"{out}/refused_customers")
        report = operations.customer_onboarding(spark, root)
        assert customers.count() + refused.count() == report.count() and refused.count() > 0
        assert customers.join(addresses, "address_id", "left_anti").count() == 0
        assert addresses.count() == addresses.select("street", "map_point").distinct().count() == addresses.select("address_id").distinct().count()
    publish.publish_ratings(spark, root, out)
    rejected = read_latest(spark, f"{out}/rejected_feedback")
    assert {r[0] for r in rejected.select("reject_reason").distinct().collect()} >= {"bad_rating", "unknown_job"}
    feedback = spark.read.parquet(f"{root}/courier_feedback.parquet").dropDuplicates(["feedback_id"]).count()
    counted = operations.rating_report(spark, root).where("role = 'courier'").agg(F.sum("n_ratings")).first()[0]
    assert rejected.where("role = 'courier'").count() + counted == feedback


def test_appended_rows_are_appended_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    jobs = dispatch.request_intake(spark, root).where("job_id is not null").select("job_id", "restaurant_id", "create_time")
    cut = dt(2025, 4, 21)
    publish.append_jobs(spark, jobs.where(F.col("create_time") <= F.lit(cut)), f"{tmp_path}/jobs", cut)
    added = publish.append_jobs(spark, jobs, f"{tmp_path}/jobs", dt(2025, 4, 28))
    assert rows(added) == rows(operations.bulk_append(spark, root))
    assert publish.append_jobs(spark, jobs, f"{tmp_path}/jobs", dt(2025, 4, 29)).count() == 0
    skipped = Ledger(spark, f"{tmp_path}/jobs").read("skipped_job", "job_id long")
    assert skipped.count() == 2 * jobs.count() - added.count()

    requests = spark.read.parquet(f"{root}/delivery_requests.parquet")
    publish.append_staged_requests(spark, requests.where(F.col("received_at") <= F.lit(cut)), f"{tmp_path}/live", dt(2025, 4, 28))
    added = publish.append_staged_requests(spark, requests, f"{tmp_path}/live", dt(2025, 4, 28))
    assert added.count() > 0 and rows(added) == rows(operations.staged_request_load(spark, root))
    assert publish.append_staged_requests(spark, requests, f"{tmp_path}/live", dt(2025, 4, 28)).count() == 0


def test_deleted_couriers_and_new_area_ids_reach_all_tables(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.01"), str(tmp_path)
    first = publish.delete_inactive_couriers(spark, root, out)
    assert rows(first) == rows(operations.cascade_delete(spark, root))
    gone = first.where("deleted").select("driver_id")
    left, located = read_latest(spark, f"{out}/couriers"), read_latest(spark, f"{out}/driver_location")
    assert left.join(gone, "driver_id", "left_semi").count() == located.join(gone, "driver_id", "left_semi").count() == 0
    assert located.join(left, "driver_id", "left_anti").count() == 0 and located.count() > 0
    assert publish.delete_inactive_couriers(spark, root, out).where("deleted").count() == 0

    mapping = spark.range(1, 21).select(F.col("id").alias("old_id"), (F.col("id") + 1000).alias("new_id"))
    for _ in range(2):
        publish.rewrite_area_ids(spark, root, out, mapping)
        for name in ("area_forecasts", "model_runs"):
            before = spark.read.parquet(f"{root}/{name}.parquet").withColumn("area_id", F.expr("if(area_id <= 20, area_id + 1000, area_id)"))
            assert rows(read_latest(spark, f"{out}/{name}")) == rows(before)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_settlement_equals_reference_sql_and_adds_up(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    got = spark_rows(operations.weekly_settlement(spark, root))
    assert len(got) and diff(got, duckdb_rows(root, SETTLEMENT), list(got.columns)) is None
    publish.publish_settlement(spark, root, str(tmp_path))
    assert read_latest(spark, f"{tmp_path}/weekly_settlement").agg(F.sum("balance")).first()[0] == 0


def test_settlement_that_does_not_add_up_is_not_written(spark, tmp_path, monkeypatch):
    wrong = spark.createDataFrame([(dt(2025, 3, 3), "courier", 1, 5)], "week_start timestamp, role string, party_id long, balance long")
    monkeypatch.setattr(publish, "weekly_settlement", lambda *_: wrong)
    with pytest.raises(ValueError, match="add up to 5"):
        publish.publish_settlement(spark, "unused", str(tmp_path))
    assert not os.listdir(tmp_path)
