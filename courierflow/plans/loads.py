"""Scheduled loads of arriving requests, and the deletion of old ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierflow.operators import demand as demand_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.plans import publish
from courierflow.plans.catalog import Delivery
from courierflow.schemas import INTAKE_ROWS, REQUEST_ROWS, SERIES, TABLES
from courierflow.session import scratch_path
from courierflow.sources.ledger import Ledger
from courierflow.sources.versions import read_latest, write_version

LOADS = (
    "load_date date, rows_received long, requests_added long, jobs_added long, requests_rejected long, area_hours_added long"
)


def _series_growth(counts: DataFrame, series: DataFrame) -> DataFrame:
    """``load_date, area_hours_added``: hours by which loads of ``counts`` (with their
    ``load_date``) extend the gap-free series of each area, one load after the other."""

    def hour(time: str):
        return F.unix_timestamp(time) / 3600

    stored = series.groupBy("area_id").agg(F.min(hour("start_hour")).alias("low"), F.max(hour("start_hour")).alias("high"))
    loaded = counts.groupBy("area_id", "load_date").agg(F.min(hour("start_hour")).alias("low"), F.max(hour("start_hour")).alias("high"))
    both = stored.withColumn("load_date", F.lit(None).cast("date")).unionByName(loaded)
    so_far = Window.partitionBy("area_id").orderBy(F.asc_nulls_first("load_date"))
    size = F.max("high").over(so_far) - F.min("low").over(so_far) + 1
    sized = both.withColumn("size", size).withColumn("gained", F.col("size") - F.coalesce(F.lag("size").over(so_far), F.lit(0)))
    return sized.where("load_date is not null").groupBy("load_date").agg(F.sum("gained").cast("long").alias("area_hours_added"))


def load_requests(spark: SparkSession, root: str, out: str, until: datetime | None = None) -> DataFrame:
    """Load all requests received since the last load and before ``until``, a midnight
    (default: all there are), and return what each date has added so far.

    A daily job loads one date. After a pause, the dates missed are loaded together,
    with the same rows and figures as one by one. Under ``out`` are the live request
    table, the tables that intake derives, and the hourly demand series. A load counts
    once all of them are written, so a stop leaves no half of it, and no date is
    loaded twice.
    """
    d = Delivery(spark, root)
    ledger = Ledger(spark, out)
    last = ledger.last()
    arrived = d.table("delivery_requests")
    if last:
        arrived = arrived.where(F.col("received_at") >= F.lit(last[1]))
    if until is None:
        newest = arrived.agg(F.max("received_at")).first()[0]
        until = newest and datetime(newest.year, newest.month, newest.day) + timedelta(days=1)
    if until is None or (last and last[1] >= until):
        return ledger.read("loads", LOADS)
    arrived = arrived.where(F.col("received_at") < F.lit(until)).withColumn("load_date", F.to_date("received_at"))

    live = ledger.read("delivery_requests", TABLES["delivery_requests"]).select("request_id")
    new = arrived.drop("load_date").dropDuplicates(["request_id"]).join(live, "request_id", "left_anti")
    new = ledger.write(new.select(*TABLES["delivery_requests"].names), "delivery_requests")
    intake = intake_ops.request_intake(new, d.table("restaurants"), d.index).checkpoint()
    for name, rows in intake_ops.intake_tables(intake).items():
        ledger.write(rows, name)

    jobs = demand_ops.jobs_with_area(job_ops.accepted_jobs(intake), d.restaurant_places).where("area_id is not null")
    hours = jobs.select("area_id", "pickup_time", F.date_trunc("hour", "pickup_time").alias("start_hour"), F.to_date("received_at").alias("load_date"))
    before = ledger.snapshot("hourly_demand", SERIES)
    ledger.write(demand_ops.merge_hourly_demand(before, hours), "hourly_demand")

    accepted = F.col("reject_reason").isNull().cast("long")
    added = intake.groupBy(F.to_date("received_at").alias("load_date")).agg(
        F.count("*").alias("requests_added"), F.sum(accepted).alias("jobs_added"), F.sum(1 - accepted).alias("requests_rejected")
    )
    received = arrived.groupBy("load_date").agg(F.count("*").alias("rows_received"))
    report = received.join(added, "load_date", "left").join(_series_growth(hours, before), "load_date", "left").na.fill(0)
    ledger.write(report.select(*(c.split()[0] for c in LOADS.split(", "))), "loads")
    ledger.commit(until)
    return ledger.read("loads", LOADS)


def daily_request_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each date's load of the request log has added to the live tables. Without
    ``out``, they start empty in a new folder."""
    return load_requests(spark, root, out or scratch_path(spark, "request-load"))


def purge_requests(spark: SparkSession, root: str, out: str, before: datetime) -> DataFrame:
    """Delete the requests made before a moment and everything recorded about them.

    Tables are taken from their newest version under ``out``, or from ``root`` if there
    is none yet, and written to ``out`` without the deleted rows. The job, job detail,
    customer and address tables under ``out`` lose the rows of these requests too; the
    hourly demand series stays as it is. Returns rows deleted and kept per source table.
    """

    def current(name: str) -> DataFrame:
        return publish.current_table(spark, root, out, name)

    requests = current("delivery_requests")
    old = F.coalesce(F.col("requested_at") < F.lit(before), F.lit(False))
    deleted = requests.where(old).select("request_id").distinct().checkpoint()
    tables = {"delivery_requests": (requests, requests.where(~old))}
    for name, column in REQUEST_ROWS.items():
        tables[name] = (current(name), current(name).join(deleted.select(F.col("request_id").alias(column)), column, "left_anti"))

    counts = []
    for name, (rows, kept) in tables.items():
        all_rows = rows.agg(F.count("*").alias("rows"))
        path = write_version(kept.select(*rows.columns), f"{out}/{name}")
        left = spark.read.schema(rows.schema).parquet(path).agg(F.count("*").alias("rows_kept"))
        counts.append(all_rows.join(left).select(F.lit(name).alias("table_name"), (F.col("rows") - F.col("rows_kept")).alias("rows_deleted"), "rows_kept"))
    for name, column in INTAKE_ROWS.items():
        rows = read_latest(spark, f"{out}/{name}")
        if rows is not None:
            write_version(rows.join(deleted.select(F.col("request_id").alias(column)), column, "left_anti").select(*rows.columns), f"{out}/{name}")
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report


def old_request_purge(spark: SparkSession, root: str, before: datetime = datetime(2025, 3, 31), out: str | None = None) -> DataFrame:
    """Rows that the retention limit deletes from each table. Without ``out``, the
    tables derived from the requests are built in a new folder first."""
    if out is None:
        out = scratch_path(spark, "purge")
        publish.publish_intake(spark, root, out)
        publish.publish_series(spark, root, out)
    return purge_requests(spark, root, out, before)
