"""Live alerts for jobs that no courier takes in time.

Requests, claims and events are read as streams. A job waits in state for its alert
time, and a timer raises the alert. It stays for as long as a late row may still
show that the job was settled in time, and withdraws the alert if one does.

The streams' clock is the newest time that jobs, claims and closing events have all
reached. Rows may be days late, but
alerts can't wait for days. So the watermark follows a column that lies that far after
a row's own time: the timers run by the newest time seen, and a row only counts as late
once the allowed delay has passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators.placement import AreaIndex
from courierflow.streaming.jobs import _run, _write_batch, read_latest_by_key, source

LATE_DAYS = 3
_LATE_MS = LATE_DAYS * 86_400_000
WAITING, RAISED, SETTLED = "waiting", "raised", "settled"
_STATUSES = [WAITING, RAISED, SETTLED]  # a job's status in state is its place here
_NEW = -1
#: Jobs are kept in so many groups by a hash of their id. A call for each job would cost
#: far more than its rows.
GROUPS = 128
ALERT_OUT = "job_id long, restaurant_id long, create_time timestamp, status string"
#: Tables of 64-bit integers, times in milliseconds. ``early`` has the claims and events
#: that came before their job.
ALERT_STATE = "jobs binary, early binary"
_JOBS = ["job_id", "restaurant_id", "created", "status"]
_EARLY = ["job_id", "at"]


def _table(data: bytes, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(data, "int64").reshape(-1, len(columns)), columns=columns)


def _alert_step(wait_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        jobs, early = (_table(data, names) for data, names in zip(state.get if state.exists else (b"", b""), (_JOBS, _EARLY), strict=True))
        rows = pd.concat(batches)
        rows["at"] = rows["at"].astype("datetime64[ms]").astype("int64")
        now = state.getCurrentWatermarkMs()

        # What no row can change any more is forgotten, unless one has just come.
        over = (jobs["status"] != _STATUSES.index(WAITING)) & (jobs["created"] + wait_ms + _LATE_MS < now)
        jobs = jobs[~over | jobs["job_id"].isin(rows["job_id"])]
        made = rows[rows["restaurant_id"].notna()].rename(columns={"at": "created"}).assign(status=_NEW)
        jobs = pd.concat([jobs, made[_JOBS].astype("int64")]).drop_duplicates("job_id", ignore_index=True)

        times = pd.concat([early, rows.loc[rows["restaurant_id"].isna(), _EARLY].astype("int64")], ignore_index=True)
        created = times["job_id"].map(jobs.set_index("job_id")["created"])
        in_time = times["job_id"][times["at"].between(created, created + wait_ms)]
        early = times[created.isna()].drop_duplicates()
        last = early.groupby("job_id")["at"].transform("max") + _LATE_MS
        early = early[(last >= now) | early["job_id"].isin(rows["job_id"])]

        before, alert = jobs["status"], jobs["created"] + wait_ms
        unsettled = before.where(before == _STATUSES.index(RAISED), (alert < now).astype("int64"))
        settled = (before == _STATUSES.index(SETTLED)) | jobs["job_id"].isin(in_time)
        jobs["status"] = unsettled.mask(settled, _STATUSES.index(SETTLED))

        if jobs.empty and early.empty:
            state.remove()
            return
        state.update((jobs[_JOBS].to_numpy("int64").tobytes(), early[_EARLY].to_numpy("int64").tobytes()))
        due = pd.concat([alert.where(jobs["status"] == _STATUSES.index(WAITING), alert + _LATE_MS), last[early.index]])
        state.setTimeoutTimestamp(max(int(due.min()), now) + 1)
        changed = jobs[jobs["status"] != before]
        if len(changed):
            yield pd.DataFrame({
                "job_id": changed["job_id"], "restaurant_id": changed["restaurant_id"],
                "create_time": pd.to_datetime(changed["created"], unit="ms"), "status": [_STATUSES[s] for s in changed["status"]],
            })

    return step


def stream_unclaimed_jobs(
    spark: SparkSession,
    landings: dict[str, str],
    restaurants: DataFrame,
    couriers: DataFrame,
    index: AreaIndex,
    checkpoint: str,
    sink: str,
    wait_min: int = 10,
    files_per_batch: int = 1,
) -> None:
    """Follow ``delivery_requests``, ``courier_claims`` and ``job_events`` in the folders
    that ``landings`` names, and append each change of a job's alert to ``sink``. After a
    stop, the checkpoint tells where to go on."""

    def timed(rows: DataFrame, time: str, restaurant: str = "cast(null as long)") -> DataFrame:
        """Rows as the state takes them. Only a request has a restaurant."""
        columns = [F.col("request_id").alias("job_id"), F.col(time).alias("at"), F.expr(restaurant).alias("restaurant_id")]
        late_from = F.timestamp_add("DAY", F.lit(LATE_DAYS), F.col("at"))
        return rows.select(*columns).withColumn("late_from", late_from).withWatermark("late_from", f"{LATE_DAYS} days")

    # Retries of a request need no removal: the state takes them as the same job.
    requests = source(spark, landings["delivery_requests"], "delivery_requests", files_per_batch)
    jobs = job_ops.accepted_jobs(intake_ops.request_intake(requests, restaurants, index, distinct=False))
    claims = job_ops.resolved_claims(source(spark, landings["courier_claims"], "courier_claims", files_per_batch), couriers, distinct=False)
    events = source(spark, landings["job_events"], "job_events", files_per_batch).where("is_override or status_id = 5")
    rows = timed(jobs, "create_time", "restaurant_id").unionByName(timed(claims.where("driver_id is not null"), "claimed_at")).unionByName(timed(events, "event_time"))
    groups = rows.withColumn("group", F.pmod(F.xxhash64("job_id"), F.lit(GROUPS))).groupBy("group")
    out = groups.applyInPandasWithState(_alert_step(wait_min * 60_000), ALERT_OUT, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    _run(spark, out.writeStream.outputMode("append").foreachBatch(_write_batch(sink)), checkpoint)


def read_unclaimed_jobs(spark: SparkSession, sink: str, restaurant_places: DataFrame, as_of: datetime, wait_min: int = 10) -> DataFrame:
    """The alerts that stand at ``as_of``, by all that has arrived."""
    latest = read_latest_by_key(spark, sink, ["job_id"]).where(F.col("status") != SETTLED)
    alerts = latest.withColumn("alert_time", F.timestamp_add("MINUTE", F.lit(wait_min), F.col("create_time")))
    places = restaurant_places.select("restaurant_id", "area_id")
    return alerts.where(F.col("alert_time") <= F.lit(as_of)).join(places, "restaurant_id", "left").select("job_id", "restaurant_id", "area_id", "create_time", "alert_time")
