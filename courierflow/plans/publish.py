"""Jobs that compute a query over a table folder and write its tables.

Each writer either writes a new version of its table (readers take the
newest, so a rerun over the same input gives the same tables and adds no
rows) or appends through a key check (so a rerun after a stop adds nothing).
Nothing is deleted. Output folders come from the caller.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierflow.operators import areas as area_ops
from courierflow.operators import customers as customer_ops
from courierflow.operators import demand as demand_ops
from courierflow.operators import forecasts as forecast_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import locations as location_ops
from courierflow.operators import maintenance as maint_ops
from courierflow.operators import models as model_ops
from courierflow.plans.catalog import END, Delivery
from courierflow.plans.operations import weekly_settlement
from courierflow.schemas import JOB, MODEL, PREDICTIONS, REFERENCES, TABLES
from courierflow.sources.ledger import Ledger
from courierflow.sources.tables import read_table
from courierflow.sources.versions import exists as _exists
from courierflow.sources.versions import read_latest, write_version


def publish_areas(spark: SparkSession, root: str, out: str) -> None:
    """Accepted zones as a typed table; rejected zones with their status."""
    area_ops.write_areas(Delivery(spark, root).ingested_areas, f"{out}/area", f"{out}/rejected_area")


def publish_intake(spark: SparkSession, root: str, out: str) -> None:
    """Address, customer, job detail and job tables; rejected requests. They are all
    written from one pass over the requests."""
    intake_ops.write_intake(Delivery(spark, root).intake.checkpoint(), out)


def publish_onboarding(spark: SparkSession, root: str, out: str) -> None:
    """Restaurant and address tables with refused restaurants; user and
    driver tables of the courier roster."""
    d = Delivery(spark, root)
    onboarded = intake_ops.restaurant_onboarding(d.table("restaurants"), d.index)
    ok = onboarded.filter(F.col("status") == "accepted")
    write_version(ok.select("address_id", "street", F.struct("x", "y").alias("map_point"), "area_id"), f"{out}/restaurant_address")
    write_version(ok.select("restaurant_id", "name", "address_id", "email"), f"{out}/restaurant")
    write_version(onboarded.filter(F.col("status") != "accepted").select("restaurant_id", "status"), f"{out}/refused_restaurant")
    intake_ops.write_onboarding(intake_ops.courier_onboarding(d.table("couriers")), out)


def publish_series(spark: SparkSession, root: str, out: str) -> None:
    """The hourly demand series and the jobs left out for lack of a zone."""
    jobs_area = Delivery(spark, root).jobs_area.select("job_id", "restaurant_id", "pickup_time", "area_id").checkpoint()
    demand_ops.write_series(demand_ops.hourly_demand(jobs_area), f"{out}/hourly_demand")
    write_version(demand_ops.arealess_jobs(jobs_area), f"{out}/hourly_demand_rejects")


def merge_series(spark: SparkSession, series_table: str, batch_jobs_area: DataFrame) -> str:
    """Replace the stored series with the series merged with a late batch:
    the merge is written as the table's newest version."""
    stored = read_latest(spark, series_table)
    return demand_ops.write_series(demand_ops.merge_hourly_demand(stored, batch_jobs_area), series_table)


def publish_job_states(spark: SparkSession, root: str, out: str, as_of: datetime = END) -> None:
    """The job table snapshot at as_of."""
    write_version(Delivery(spark, root).states(as_of), f"{out}/job")


def publish_positions(spark: SparkSession, root: str, out: str, as_of: datetime = END) -> None:
    """The driver location table and the pings of unknown drivers."""
    d = Delivery(spark, root)
    location_ops.write_positions(
        d.positions(as_of), location_ops.rejected_pings(d.table("courier_pings"), d.table("couriers"), as_of), out
    )


def publish_pricing(spark: SparkSession, root: str, out: str, hourly_rate: float = 10.0) -> None:
    """Job details with their estimated worth."""
    d = Delivery(spark, root)
    priced = d.jobs.select("job_id", "restaurant_id", "create_time", "pickup_time", "package_size").join(
        d.pricing(hourly_rate), "job_id"
    )
    write_version(priced, f"{out}/job_detail_priced")


def publish_quality_report(spark: SparkSession, root: str, out: str) -> None:
    d = Delivery(spark, root)
    write_version(maint_ops.constraint_report({n: d.table(n) for n in TABLES}), f"{out}/quality_report")


def publish_settlement(spark: SparkSession, root: str, out: str, as_of: datetime = END) -> None:
    """The weekly settlement. It is only written if the balances of each week add up to 0."""
    rows = weekly_settlement(spark, root, as_of).checkpoint()
    off = rows.groupBy("week_start").agg(F.sum("balance").alias("off")).where("off != 0").first()
    if off is not None:
        raise ValueError(f"balances of the week from {off.week_start} add up to {off.off}, not 0")
    write_version(rows, f"{out}/weekly_settlement")


def publish_customers(spark: SparkSession, root: str, out: str) -> None:
    """Linked address and customer tables of all requests, and refused customers."""
    d = Delivery(spark, root)
    onboarded = customer_ops.onboard_customers(d.table("delivery_requests"), d.index).checkpoint()
    for name, rows in customer_ops.customer_tables(onboarded).items():
        write_version(rows, f"{out}/{name}")


def publish_ratings(spark: SparkSession, root: str, out: str, as_of: datetime = END) -> None:
    """The rating report, and the feedback left out of it with the reason."""
    d = Delivery(spark, root)
    rated = customer_ops.rated_jobs(d.table("courier_feedback"), d.table("restaurant_feedback"), d.states(as_of)).checkpoint()
    write_version(customer_ops.rating_report(rated), f"{out}/rating_report")
    write_version(rated.where("reject_reason is not null").select("role", "feedback_id", "reject_reason"), f"{out}/rejected_feedback")


def current_table(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    """A source table's newest version under ``out``, or the table under ``root`` if
    no job has rewritten it yet."""
    source = read_table(spark, root, name)
    latest = read_latest(spark, f"{out}/{name}", source.schema)
    return source if latest is None else latest


def append_jobs(spark: SparkSession, staged: DataFrame, out: str, at: datetime) -> DataFrame:
    """Append staged job rows to the job table under ``out``, with defaults for columns
    they lack. Ids already there are skipped and written to ``skipped_job``. Returns
    the rows appended: none if the same rows come again."""
    ledger = Ledger(spark, out)
    new, skipped = maint_ops.append_rows(ledger.read("job", JOB), staged, "job_id")
    ledger.write(skipped.select("job_id"), "skipped_job")
    appended = ledger.write(new, "job")
    ledger.commit(at)
    return appended


def append_staged_requests(spark: SparkSession, staged: DataFrame, out: str, as_of: datetime) -> DataFrame:
    """Append the staged requests that the live request table under ``out`` lacks, copy
    for copy. Returns the rows appended. A load that stopped counts as not done."""
    ledger = Ledger(spark, out)
    schema = TABLES["delivery_requests"]
    new = maint_ops.incremental_load(staged, ledger.read("delivery_requests", schema), as_of)
    appended = ledger.write(new.select(*schema.names), "delivery_requests")
    ledger.commit(as_of)
    return appended


def delete_inactive_couriers(spark: SparkSession, root: str, out: str, as_of: datetime = END) -> DataFrame:
    """Write the courier and position tables without inactive couriers that no job
    refers to. Returns the decision on each of them."""
    d = Delivery(spark, root)
    couriers, positions = current_table(spark, root, out, "couriers"), d.positions(as_of).checkpoint()
    decisions = maint_ops.cascade_delete(couriers, couriers.where("not active"), d.states(as_of), positions).checkpoint()
    left, located = maint_ops.apply_cascade_delete(couriers, positions, decisions)
    write_version(left.select(*couriers.columns), f"{out}/couriers")
    write_version(located.select(*positions.columns), f"{out}/driver_location")
    return decisions


def rewrite_area_ids(spark: SparkSession, root: str, out: str, mapping: DataFrame) -> None:
    """Write each table that refers to zones with the ids that ``mapping`` (old_id,
    new_id) gives them."""
    for name, column, parent, _ in REFERENCES:
        if parent == "delivery_areas":
            rows = current_table(spark, root, out, name)
            write_version(maint_ops.remap_keys(rows, column, mapping).select(*rows.columns), f"{out}/{name}")


def append_forecasts(spark: SparkSession, store: str, rows: DataFrame, refused: str | None = None) -> DataFrame:
    """Append forecast rows (forecast_id, area_id, start_hour,
    predicted_value, written_at) through the first-write-wins rule: hours
    already stored and later writes of one hour are refused. Returns the
    decisions; appending the same rows again accepts nothing."""
    existing = spark.read.schema(PREDICTIONS).parquet(store) if _exists(spark, store) else None
    decided = forecast_ops.prediction_append(existing, rows).checkpoint()
    forecast_ops.append_to_store(store, decided)
    if refused is not None:
        decided.filter(~F.col("accepted")).write.mode("append").parquet(refused)
    return decided


def run_forecast_refresh(
    spark: SparkSession,
    root: str,
    store: str,
    models: str,
    search_log: str,
    as_of: datetime = END,
    min_rows: int = 1000,
    series: DataFrame | None = None,
) -> DataFrame:
    """One scheduled forecast pass over all zones, with its writes.

    1. Zones that qualify and have no model get a model search: a start row is logged,
       the rules are backtested, and an end row is logged.
    2. Each zone resumes from its saved model, which holds the trailing hours that
       forecasts depend on, and takes only later hours from ``series`` (the stored
       demand series; by default it is built from the requests). Every closed hour whose
       next hour has no stored forecast is forecast by the zone's own rule and appended
       through the store's first-write-wins rule (the store starts from the recorded
       forecasts).
    3. The models are saved with the hours they have now seen, as a new snapshot.

    A rerun adds no forecasts. A pass stopped before step 3 is made up for by the next
    one: it resumes from the models before it and forecasts what is still missing.
    Returns the forecasts appended by this pass.
    """
    d = Delivery(spark, root)
    if not _exists(spark, store):
        seed = forecast_ops.stored_forecasts(forecast_ops.prediction_append(None, d.table("area_forecasts")))
        seed.write.mode("append").parquet(store)
    stored = spark.read.schema(PREDICTIONS).parquet(store)
    runs = d.table("model_runs")
    if _exists(spark, search_log):
        runs = runs.unionByName(spark.read.schema(TABLES["model_runs"]).parquet(search_log))
    saved = read_latest(spark, models, MODEL)
    if saved is None:
        saved = spark.createDataFrame([], MODEL)

    closed = (d.series if series is None else series).where(F.col("start_hour") < F.date_trunc("hour", F.lit(as_of))).checkpoint()
    unsaved = closed.join(saved, "area_id", "left_anti")
    fresh = model_ops.trainable_areas(unsaved, runs, min_rows).select("area_id").checkpoint()
    next_run = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    numbered = fresh.select("area_id", (F.lit(next_run) + F.row_number().over(Window.orderBy("area_id")) * 2 - 1).alias("run_id"))

    def log(run: Column, running: bool) -> None:
        rows = numbered.select(run.alias("run_id"), "area_id", F.lit(as_of).alias("row_created"), F.lit(running).alias("in_progress"))
        rows.write.mode("append").parquet(search_log)

    log(F.col("run_id"), True)
    new_rules = model_ops.chosen_rules(unsaved, runs, min_rows).join(saved, "area_id", "left_anti")
    rules = saved.select("area_id", "kind", F.col("params")["backtest_error"].alias("error")).unionByName(new_rules).checkpoint()
    log(F.col("run_id") + 1, False)

    history = model_ops.resumed_history(closed, saved).checkpoint()
    work = forecast_ops.unforecast_hours(history.where("is_new"), stored, as_of, 1)
    new = model_ops.refresh_forecasts(history, work, rules)
    rows = new.select(
        F.xxhash64("area_id", "start_hour").alias("forecast_id"), "area_id", "start_hour", "predicted_value",
        F.lit(as_of).alias("written_at"),
    )
    decided = append_forecasts(spark, store, rows)
    write_version(maint_ops.model_state_upsert(saved, model_ops.model_states(history, rules)), models)
    return decided.filter("accepted").select("area_id", "start_hour", "predicted_value")


def run_forecast_backfill(
    spark: SparkSession,
    root: str,
    store: str,
    models: str,
    search_log: str,
    passes_log: str,
    moments: list[datetime],
    min_rows: int = 1000,
) -> list[datetime]:
    """Run the refresh pass at each moment in order, each resuming from the
    store and model snapshot the previous pass left. A finished pass is
    recorded in ``passes_log`` after its model state is saved; a backfill
    restarted after a stop skips the recorded passes. Returns the moments
    run by this call."""
    done: set = set()
    if _exists(spark, passes_log):
        done = {r.as_of for r in spark.read.parquet(passes_log).select("as_of").distinct().collect()}
    ran = []
    for moment in sorted(moments):
        if moment in done:
            continue
        run_forecast_refresh(spark, root, store, models, search_log, moment, min_rows)
        spark.createDataFrame([(moment,)], "as_of timestamp").write.mode("append").parquet(passes_log)
        ran.append(moment)
    return ran
