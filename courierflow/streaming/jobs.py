"""Structured Streaming jobs over arriving files.

Every job reads a folder of parquet files as a stream with the table's
declared schema, keeps its progress in a checkpoint folder (so a stop and
restart neither loses nor repeats input) and writes to a sink folder. Static
dimensions (restaurants, zones, couriers) are joined stream-static.

* request intake: state-store dedup on request_id (any lateness), then the
  batch intake rules; jobs and rejects are appended to their own tables.
* hourly demand: intake, restaurant zone, then a streaming count per zone and
  pickup hour in update mode; each micro-batch's changed counts are appended
  under their batch id, and the newest count per key wins on read.
* courier positions: a streaming maximum per courier, whose watermark forgets
  couriers silent for the expiry.
* job states: per-job state holds the job's few lifecycle steps (only its
  first eligible claim), refolded in time order whenever a late step arrives.
* closed hours and forecasts: per-zone state emits each pickup hour once it
  has closed (zeros included) and a second query turns closed hours into
  next-hour forecasts with the seasonal-mean rule, resuming from state.
"""

from __future__ import annotations

from collections.abc import Iterator
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courierflow.operators import demand as demand_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators.placement import AreaIndex
from courierflow.plans.publish import append_forecasts
from courierflow.schemas import PREDICTIONS, TABLES


def source(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the files arriving in ``path``, in arrival order. A micro-batch takes
    ``files_per_batch`` of them: let it grow with the number of files that arrive together."""
    return spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process all that has arrived. A new stream splits its state by the session's cores:
    every micro-batch opens and commits each part, however few rows it brings."""
    shuffles = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(shuffles)
    spark.conf.set(shuffles, min(int(usual), spark.sparkContext.defaultParallelism))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(shuffles, usual)
    q.awaitTermination()


def _stored_places(restaurant_places: DataFrame) -> DataFrame:
    """The restaurants' zones, found once and not again in every micro-batch."""
    return restaurant_places.select("restaurant_id", "area_id").checkpoint()


# --- requests -------------------------------------------------------------------------


def stream_request_intake(
    spark: SparkSession, landing: str, restaurants: DataFrame, index: AreaIndex, checkpoint: str, sink: str,
    files_per_batch: int = 1,
) -> None:
    """Load every arriving request once (state-store dedup on request_id). Accepted ones
    are appended to the address, customer, job detail and job tables under ``sink``,
    rejected ones with their reason to ``rejected_requests``."""
    stream = source(spark, landing, "delivery_requests", files_per_batch)
    rows = intake_ops.request_intake(stream, restaurants, index.stored())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the tables must not each run the stream's state again
        accepted = job_ops.accepted_jobs(batch).select(*intake_ops.INTAKE_COLUMNS)
        for name, table in {"accepted_requests": accepted, **intake_ops.intake_tables(batch)}.items():
            _write_batch(f"{sink}/{name}")(table, batch_id)
        batch.unpersist()

    _run(spark, rows.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def read_stream_table(spark: SparkSession, sink: str, name: str, key: str) -> DataFrame:
    """One of the tables that the intake stream appends to. Rows that a batch repeated
    after a stop are read once."""
    return spark.read.parquet(f"{sink}/{name}").dropDuplicates([key]).drop("batch_id")


def read_request_intake(spark: SparkSession, sink: str) -> DataFrame:
    """All requests loaded so far, accepted or not."""
    accepted = read_stream_table(spark, sink, "accepted_requests", "request_id")
    rejected = read_stream_table(spark, sink, "rejected_requests", "request_id")
    return accepted.unionByName(rejected, allowMissingColumns=True).select(*intake_ops.INTAKE_COLUMNS)


def _write_batch(sink: str):
    """Append a micro-batch's rows under its batch id. A batch replayed after
    a stop appends the same rows again; readers keep one row per key and
    batch, so the replay changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{sink}/batch_id={batch_id}")

    return write


def stream_hourly_demand(
    spark: SparkSession,
    landing: str,
    restaurants: DataFrame,
    restaurant_places: DataFrame,
    index: AreaIndex,
    checkpoint: str,
    sink: str,
    files_per_batch: int = 1,
) -> None:
    """Live counts of distinct jobs per zone and pickup hour, any lateness.
    Each micro-batch appends its changed keys under its batch id; a replayed
    batch repeats identical rows, which the reader collapses."""
    stream = source(spark, landing, "delivery_requests", files_per_batch)
    intake = intake_ops.request_intake(stream, restaurants, index.stored())
    jobs_area = demand_ops.jobs_with_area(job_ops.accepted_jobs(intake), _stored_places(restaurant_places))
    counts = demand_ops.hourly_counts(jobs_area)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(_write_batch(sink)), checkpoint)


def read_latest_by_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest written row per key across micro-batches."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


# --- courier positions -----------------------------------------------------------------

def stream_courier_positions(
    spark: SparkSession, landing: str, couriers: DataFrame, checkpoint: str, sink: str, expiry_min: int = 20,
    files_per_batch: int = 1,
) -> None:
    """Last position per known courier; a ping older than the courier's
    current one never replaces it. State holds a courier's last ping of each span of
    ``expiry_min`` and forgets it once the newest capture seen is that much later."""
    pings = source(spark, landing, "courier_pings", files_per_batch)
    known = couriers.select("driver_id").distinct()
    rows = (
        pings.filter(F.col("coordinates").isNotNull())
        .join(F.broadcast(known), "driver_id", "left_semi")
        .select("driver_id", F.col("coordinates.x").alias("x"), F.col("coordinates.y").alias("y"), "captured", "ping_id")
        .withWatermark("captured", f"{expiry_min} minutes")
    )
    last = F.max(F.struct("captured", "ping_id", "x", "y")).alias("last")
    out = rows.groupBy("driver_id", F.window("captured", f"{expiry_min} minutes")).agg(last).select("driver_id", "last.*")
    _run(spark, out.writeStream.outputMode("update").foreachBatch(_write_batch(sink)), checkpoint)


def read_courier_positions(spark: SparkSession, sink: str, index: AreaIndex, expiry_min: int = 20) -> DataFrame:
    """Final live positions: each courier's newest ping, kept when strictly
    later than the newest capture minus the expiry, with zone."""
    df = spark.read.parquet(sink)
    newest = F.broadcast(df.agg(F.max("captured").alias("newest")))
    recent = df.join(newest, F.col("captured") > F.col("newest") - F.make_interval(mins=F.lit(expiry_min)))
    live = recent.groupBy("driver_id").agg(F.max(F.struct("captured", "ping_id", "x", "y")).alias("last")).select("driver_id", "last.*")
    return index.place(live.select("driver_id", "x", "y", "captured")).select("driver_id", "x", "y", "captured", "area_id")


# --- job states ---------------------------------------------------------------------------

def stream_job_states(
    spark: SparkSession,
    claims_landing: str,
    events_landing: str,
    jobs: DataFrame,
    couriers: DataFrame,
    checkpoint: str,
    sink: str,
    files_per_batch: int = 1,
) -> None:
    """Live job states from streamed claims and events. However late a step
    arrives, it is applied in time order as if on time: the state store keeps
    each job's first eligible claim and its few distinct events, and a job that gets
    a new one is folded again."""
    jobs_s = jobs.select("job_id", "create_time")
    owners = intake_ops.account_ids(couriers, "account_email", "driver_id")
    claims = (
        source(spark, claims_landing, "courier_claims", files_per_batch)
        .withColumn("email", F.regexp_replace(F.lower("account_email"), r"\s+$", ""))
        .join(owners, "email", "left")
        .filter(F.col("resolved_id").isNotNull())
        .join(jobs_s, F.col("request_id") == F.col("job_id"))
        .filter(F.col("claimed_at") >= F.col("create_time"))
        .select("job_id", F.col("claimed_at").alias("t"), F.lit(0).alias("kind"), F.col("claim_id").alias("id"),
                F.lit(job_ops.CLAIM).alias("code"), F.col("resolved_id").alias("driver_id"))
    )
    events = (
        source(spark, events_landing, "job_events", files_per_batch)
        .join(jobs_s, F.col("request_id") == F.col("job_id"))
        .select("job_id", F.col("event_time").alias("t"), F.lit(1).alias("kind"), F.col("event_id").alias("id"),
                job_ops.event_code().alias("code"),
                "driver_id")
    )
    step = F.struct(*job_ops.STEP)
    is_claim = F.col("kind") == 0
    steps = claims.unionByName(events).filter(F.col("t").isNotNull()).groupBy("job_id").agg(
        F.min(F.when(is_claim, step)).alias("claim"), F.collect_set(F.when(~is_claim, step)).alias("events")
    )
    state = job_ops.folded_state(F.concat("events", F.array_compact(F.array("claim"))))
    out = steps.select("job_id", state.alias("s")).select(
        "job_id", "s.driver_id", "s.status_id", "s.start_time", "s.payload_collected_time", "s.end_time"
    )
    _run(spark, out.writeStream.outputMode("update").foreachBatch(_write_batch(sink)), checkpoint)


def read_job_states(spark: SparkSession, sink: str, jobs: DataFrame) -> DataFrame:
    """Final state of every accepted job: the newest streamed state, or
    pending without a driver when no step arrived."""
    latest = read_latest_by_key(spark, sink, ["job_id"])
    j = jobs.select("job_id").join(latest, "job_id", "left")
    return j.select(
        "job_id", "driver_id", F.coalesce(F.col("status_id"), F.lit(1)).alias("status_id"), "start_time",
        "payload_collected_time", "end_time",
    )


# --- closed hours and forecasts -----------------------------------------------------------

HOUR_STATE = "first_open long, counts string"
HOUR_OUT = "area_id long, start_hour timestamp, count_of_jobs long"
HOUR_MS = 3_600_000
NOTHING_EMITTED = -1


def _closed_hours_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count an area's jobs per hour and emit each hour that the watermark has passed,
    also if it is empty. Only hours before the last emitted one are late; until the
    first is emitted, rows may come in any order."""
    first_open, counts = (state.get[0], dict(_pairs(state.get[1]))) if state.exists else (NOTHING_EMITTED, {})
    for pdf in batches:
        for hour in (pdf["start_hour"].astype("datetime64[ms]").astype("int64")).tolist():
            if hour >= first_open:
                counts[hour] = counts.get(hour, 0) + 1
    closed_until = state.getCurrentWatermarkMs() // HOUR_MS * HOUR_MS
    start = min(counts, default=closed_until) if first_open == NOTHING_EMITTED else first_open
    rows = [(key[0], pd.Timestamp(h, unit="ms"), counts.pop(h, 0)) for h in range(start, closed_until, HOUR_MS)]
    if rows:
        first_open = closed_until
    state.update((first_open, ";".join(f"{k}:{v}" for k, v in counts.items())))
    if counts or first_open != NOTHING_EMITTED:
        state.setTimeoutTimestamp((min(counts) if first_open == NOTHING_EMITTED else first_open) + HOUR_MS)
    if rows:
        yield pd.DataFrame(rows, columns=["area_id", "start_hour", "count_of_jobs"])


def _pairs(text: str):
    for part in filter(None, text.split(";")):
        k, v = part.split(":")
        yield int(k), int(v)


def stream_closed_hours(
    spark: SparkSession,
    landing: str,
    restaurants: DataFrame,
    restaurant_places: DataFrame,
    index: AreaIndex,
    checkpoint: str,
    sink: str,
    delay: str = "1 hour",
    files_per_batch: int = 1,
) -> None:
    """Emit each zone's pickup hour once, after the watermark (on request
    time, so an advance order never makes current ones late) has passed its
    end; empty hours emit zeros from a zone's first job on. State per zone
    holds only open hours, and request ids are only remembered for ``delay``.
    Requests later than that are left to the batch merge."""
    stream = source(spark, landing, "delivery_requests", files_per_batch).withWatermark("requested_at", delay)
    once = stream.dropDuplicatesWithinWatermark(["request_id"])
    intake = intake_ops.request_intake(once, restaurants, index.stored(), distinct=False)
    jobs = demand_ops.jobs_with_area(job_ops.accepted_jobs(intake), _stored_places(restaurant_places)).filter(F.col("area_id").isNotNull())
    hours = jobs.select(
        "area_id", F.date_trunc("hour", "pickup_time").alias("start_hour"), "requested_at"
    )
    out = hours.groupBy("area_id").applyInPandasWithState(
        _closed_hours_step, HOUR_OUT, HOUR_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    _run(spark, out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)


FORECAST_STATE = "last_hour long, history string"
FORECAST_OUT = "area_id long, start_hour timestamp, predicted_value double"


def _forecast_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last_hour, history = (state.get[0], [float(v) for v in filter(None, state.get[1].split(";"))]) if state.exists else (None, [])
    rows = []
    # An area's rows come in several chunks, which are not in order of time.
    hours = pd.concat(batches).sort_values("start_hour")
    for h, c in zip(hours["start_hour"].astype("datetime64[ms]").astype("int64").tolist(), hours["count_of_jobs"].tolist()):
        if last_hour is not None and h <= last_hour:
            continue
        history = (history + [float(c)])[-672:]
        last_hour = int(h)
        seasons = [history[-168 * s] for s in range(1, 5) if len(history) >= 168 * s]
        value = sum(seasons) / len(seasons) if seasons else sum(history[-24:]) / len(history[-24:])
        rows.append((key[0], pd.Timestamp(h + HOUR_MS, unit="ms"), max(round(value, 6), 0.0)))
    if last_hour is not None:
        state.update((last_hour, ";".join(repr(v) for v in history)))
    if rows:
        yield pd.DataFrame(rows, columns=["area_id", "start_hour", "predicted_value"])


def stream_forecasts(spark: SparkSession, closed_hours: str, checkpoint: str, store: str) -> None:
    """Next-hour forecasts from the closed-hours stream, per zone, with the trailing
    history in state. They are appended to the forecast store under ``store``, where the
    first write of an hour wins, so a batch repeated after a stop adds nothing."""
    schema = "area_id long, start_hour timestamp, count_of_jobs long"
    hours = spark.readStream.schema(schema).parquet(closed_hours)
    out = hours.groupBy("area_id").applyInPandasWithState(
        _forecast_step, FORECAST_OUT, FORECAST_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.xxhash64("area_id", "start_hour").alias("forecast_id"), "area_id", "start_hour",
            F.col("predicted_value").cast("decimal(18,6)").alias("predicted_value"), F.current_timestamp().alias("written_at"),
        )
        append_forecasts(spark, store, rows)

    _run(spark, out.writeStream.outputMode("append").foreachBatch(append), checkpoint)


def read_forecasts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).parquet(store)
