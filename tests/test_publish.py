"""Writers: versioned replacement, first-write-wins forecast appends and a
resumable forecast refresh."""

import os
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F
from courierflow.plans import demand, publish
from courierflow.sources import versions


def test_versions_replace_without_deleting(spark, tmp_path):
    base = str(tmp_path / "table")
    first = versions.write_version(spark.createDataFrame([(1,)], "a long"), base)
    second = versions.write_version(spark.createDataFrame([(2,)], "a long"), base)
    assert versions.latest_version(spark, base) == second
    assert [r.a for r in versions.read_latest(spark, base).collect()] == [2]
    assert os.path.isdir(first)


def test_forecast_refresh_rerun_adds_nothing(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    store, models, log = (str(tmp_path / n) for n in ("store", "models", "log"))
    as_of = dt(2025, 4, 28)
    added = publish.run_forecast_refresh(spark, root, store, models, log, as_of, 1000)
    rows = sorted(tuple(r) for r in added.collect())
    expected = sorted(tuple(r) for r in demand.forecast_refresh(spark, root, as_of, 1000).collect())
    assert rows == expected and len(rows) > 0
    again = publish.run_forecast_refresh(spark, root, store, models, log, as_of, 1000)
    assert again.count() == 0
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("area_id", "start_hour").distinct().count()
    saved = versions.read_latest(spark, models)
    assert saved.filter(F.col("state").isNull()).count() == 0
    starts = spark.read.parquet(log).filter("in_progress").count()
    ends = spark.read.parquet(log).filter("NOT in_progress").count()
    assert starts == ends


def test_backfill_resumes_and_matches_one_pass(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    moments = [dt(2025, 4, 27, 22), dt(2025, 4, 27, 23), dt(2025, 4, 28)]
    paths = [str(tmp_path / n) for n in ("store", "models", "log", "passes")]
    assert publish.run_forecast_backfill(spark, root, *paths, moments[:2], 1000) == moments[:2]
    # a restart with the full list runs only the pass not yet finished
    assert publish.run_forecast_backfill(spark, root, *paths, moments, 1000) == moments[2:]
    stored = spark.read.parquet(paths[0])
    assert stored.count() == stored.select("area_id", "start_hour").distinct().count()
    one = [str(tmp_path / n) for n in ("store1", "models1", "log1")]
    publish.run_forecast_refresh(spark, root, *one, moments[-1], 1000)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in spark.read.parquet(one[0]).collect())


def test_resumed_pass_needs_only_new_hours_and_keeps_the_chosen_rule(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    series = demand.hourly_demand_build(spark, root).checkpoint()
    first, last = dt(2025, 4, 20), dt(2025, 4, 28)
    paths = [[str(tmp_path / f"{n}-{i}") for n in ("store", "models", "log")] for i in range(2)]
    publish.run_forecast_refresh(spark, root, *paths[0], first, 900, series)
    rules = {r.area_id: r for r in versions.read_latest(spark, paths[0][1]).collect()}
    # Hours seen by the first pass are wrong now; the second doesn't look at them.
    wrong = F.when(F.col("start_hour") < F.lit(first), 10_000).otherwise(F.col("count_of_jobs")).cast("long")
    resumed = publish.run_forecast_refresh(spark, root, *paths[0], last, 900, series.withColumn("count_of_jobs", wrong))
    assert resumed.count() > 0 and resumed.where("predicted_value > 5000").count() == 0
    again = {r.area_id: r for r in versions.read_latest(spark, paths[0][1]).collect()}
    assert rules and all(again[a].kind == r.kind and again[a].params == r.params for a, r in rules.items())

    once = publish.run_forecast_refresh(spark, root, *paths[1], last, 900, series)  # nothing saved before
    later = once.where(F.col("start_hour") > F.lit(first))
    assert sorted(tuple(r) for r in resumed.collect() if r.area_id in rules) == sorted(tuple(r) for r in later.collect() if r.area_id in rules)


def test_intake_and_series_are_written_from_one_pass_over_the_requests(spark, data_root, tmp_path, monkeypatch):
    from courierflow.plans import publish

    plans = []
    write_intake, write_series = publish.intake_ops.write_intake, publish.demand_ops.write_series
    plan = lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    monkeypatch.setattr(publish.intake_ops, "write_intake", lambda df, out: (plan(df), write_intake(df, out)))
    monkeypatch.setattr(publish.demand_ops, "write_series", lambda df, out: (plan(df), write_series(df, out)))
    publish.publish_intake(spark, f"{data_root}/sf0.001", str(tmp_path))
    publish.publish_series(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert len(plans) == 2 and not any("account_email" in p and "Relation" in p for p in plans)
