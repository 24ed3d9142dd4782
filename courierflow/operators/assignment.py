"""Central dispatch replayed in rounds: idle couriers and open jobs, one to one.

Nothing is looked up round by round. A ping makes its courier available in the few
rounds that it is recent in, a state of a job keeps its courier busy in the rounds
that it covers, and a new job is open in the rounds before it gets old. Each row
therefore names its own rounds, and all rounds are settled by the same joins.

The couriers and jobs of one round meet in one task. Their number is limited by the
couriers on the road and the jobs created within minutes, however long the history.
"""

from __future__ import annotations

import heapq
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.operators.jobs import state_at

ASSIGNED = "round_time timestamp, driver_id long, job_id long, restaurant_id long, distance double"
_MINUTE = 60_000_000  # microseconds


class Rounds:
    """Times at every full ``minutes`` from ``first`` to ``last``, both included."""

    def __init__(self, first: datetime, last: datetime, minutes: int = 10):
        self.first, self.last, self.step = F.unix_micros(F.lit(first)), F.unix_micros(F.lit(last)), minutes * _MINUTE

    def within(self, start: Column, end: Column) -> Column:
        """One row for each round from ``start`` up to, but not at, ``end``."""
        ahead = F.greatest(F.ceil(F.unix_micros(start) / self.step) * self.step, self.first)
        behind = F.least((F.ceil(F.unix_micros(end) / self.step) - 1) * self.step, self.last)
        known = start.isNotNull() & end.isNotNull()
        times = F.when(known & (ahead <= behind), F.sequence(ahead, behind, F.lit(self.step).cast("long")))
        return F.explode(F.transform(times, lambda t: F.timestamp_micros(t)))


def _after(time: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), time)


def available_couriers(pings: DataFrame, history: DataFrame, rounds: Rounds, seen_min: int = 20, busy_min: int = 60) -> DataFrame:
    """``round_time, driver_id, x, y`` of every courier seen within ``seen_min``
    minutes before a round, at the latest position, who isn't on a job started
    within ``busy_min`` minutes. Pings: ``driver_id, ping_id, x, y, captured``."""
    seen = pings.select(rounds.within(F.col("captured"), _after(F.col("captured"), seen_min)).alias("round_time"), "driver_id", F.struct("captured", "ping_id", "x", "y").alias("ping"))
    last = seen.groupBy("round_time", "driver_id").agg(F.max("ping").alias("ping"))

    def lasting(snap: Column, i: Column) -> Column:
        following = F.get(F.col("snaps"), i + 1)["t"]
        too_long = _after(snap["start_time"], busy_min)
        return F.struct(snap["status_id"].alias("status_id"), snap["driver_id"].alias("driver_id"), snap["t"].alias("since"), F.least(following, too_long).alias("until"))

    held = history.select(F.inline(F.transform("snaps", lasting))).where("status_id in (2, 3) and driver_id is not null and since < until")
    busy = held.select(rounds.within(F.col("since"), F.col("until")).alias("round_time"), "driver_id").distinct()
    return last.join(busy, ["round_time", "driver_id"], "left_anti").select("round_time", "driver_id", "ping.x", "ping.y")


def open_jobs(history: DataFrame, restaurant_places: DataFrame, rounds: Rounds, max_age_min: int = 10) -> DataFrame:
    """``round_time, job_id, restaurant_id, x, y`` of the jobs that are pending in a
    round and younger than ``max_age_min`` minutes."""
    created = history.select("job_id", "restaurant_id", "snaps", rounds.within(F.col("create_time"), _after(F.col("create_time"), max_age_min)).alias("round_time"))
    pending = created.where(F.coalesce(state_at(F.col("snaps"), F.col("round_time"))["status_id"], F.lit(1)) == 1)
    places = restaurant_places.where("x is not null and y is not null").select("restaurant_id", "x", "y")
    return pending.join(places, "restaurant_id").select("round_time", "job_id", "restaurant_id", "x", "y")


class _OpenPoints:
    """Places with waiting jobs, sorted by x, so that a search only looks as far to
    both sides as the nearest place found."""

    def __init__(self, job_id: np.ndarray, x: np.ndarray, y: np.ndarray):
        self.order = np.lexsort((job_id, y, x))
        self.job_id, x, y = job_id[self.order], x[self.order], y[self.order]
        new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
        self.next = np.flatnonzero(new)
        self.end = np.append(self.next[1:], len(x))
        self.place = np.cumsum(new) - 1
        self.x, self.y = x[self.next], y[self.next]
        self.listed, self.closed = np.arange(len(self.x)), 0

    def nearest(self, x: float, y: float) -> tuple[float, int, int]:
        """Distance, id and position of the job to take from (x, y)."""
        xs = self.x[self.listed]
        middle, reach = int(np.searchsorted(xs, x)), 32
        while True:
            low, high = max(middle - reach, 0), min(middle + reach, len(xs))
            places = self.listed[low:high]
            distance = np.sqrt((self.x[places] - x) ** 2 + (self.y[places] - y) ** 2)
            distance[self.next[places] == self.end[places]] = np.inf
            best = distance.min(initial=np.inf)
            beyond = min(x - xs[low - 1] if low else np.inf, xs[high] - x if high < len(xs) else np.inf)
            if best < beyond or (not low and high == len(xs)):
                at = self.next[places[distance == best]]
                job = at[self.job_id[at].argmin()]
                return float(best), int(self.job_id[job]), int(job)
            reach *= 4

    def take(self, job: int) -> None:
        place = self.place[job]
        self.next[place] += 1
        if self.next[place] == self.end[place]:
            self.closed += 1
            if 2 * self.closed > len(self.listed):
                self.listed = self.listed[self.next[self.listed] < self.end[self.listed]]
                self.closed = 0


def nearest_pairs(driver_id: np.ndarray, x: np.ndarray, y: np.ndarray, job_id: np.ndarray, job_x: np.ndarray, job_y: np.ndarray) -> list[tuple[int, int, float]]:
    """Pair couriers with jobs, always the nearest free pair first (ties by lower job,
    then lower driver), until one side runs out. Returns positions of courier and job,
    and their distance.

    Each courier waits with its nearest job. If that is gone when its turn comes, it
    looks again; the next one can't be nearer, so the order stays right.
    """
    if not len(driver_id) or not len(job_id):
        return []
    points = _OpenPoints(job_id, job_x, job_y)
    taken = np.zeros(len(job_id), dtype=bool)
    waiting = []
    for i, driver in enumerate(driver_id.tolist()):
        distance, job, at = points.nearest(x[i], y[i])
        waiting.append((distance, job, driver, at, i))
    heapq.heapify(waiting)
    pairs: list[tuple[int, int, float]] = []
    while waiting and len(pairs) < len(job_id):
        distance, _, driver, at, i = heapq.heappop(waiting)
        if taken[at]:
            distance, job, at = points.nearest(x[i], y[i])
            heapq.heappush(waiting, (distance, job, driver, at, i))
            continue
        taken[at] = True
        points.take(at)
        pairs.append((i, int(points.order[at]), distance))
    return pairs


def _assign_round(rows: pa.Table) -> pa.Table:
    is_job = rows["driver_id"].is_null()
    jobs, couriers = rows.filter(is_job), rows.filter(pc.invert(is_job))
    driver_id, x, y = (couriers[c].to_numpy() for c in ("driver_id", "x", "y"))
    job_id, job_x, job_y = (jobs[c].to_numpy() for c in ("job_id", "x", "y"))
    pairs = nearest_pairs(driver_id, x, y, job_id, job_x, job_y)
    courier, job, distance = zip(*pairs, strict=True) if pairs else ((), (), ())
    courier, job = pa.array(courier, pa.int64()), pa.array(job, pa.int64())
    found = {c: jobs[c].take(job) for c in ("round_time", "job_id", "restaurant_id")}
    found |= {"driver_id": couriers["driver_id"].take(courier), "distance": pa.array(distance, pa.float64())}
    return pa.table({name: found[name] for name in ("round_time", "driver_id", "job_id", "restaurant_id", "distance")})


def assign_jobs(couriers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign the open jobs of every round to its available couriers, one each and
    nearest pairs first. As many rows per round as the smaller side has; couriers
    without a position take no part."""
    none = F.lit(None).cast("long")
    located = couriers.where("x is not null and y is not null")
    rows = located.select("round_time", "driver_id", none.alias("job_id"), none.alias("restaurant_id"), "x", "y").unionByName(
        jobs.select("round_time", none.alias("driver_id"), "job_id", "restaurant_id", "x", "y")
    )
    return rows.groupBy("round_time").applyInArrow(_assign_round, ASSIGNED)
