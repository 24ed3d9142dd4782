"""Exact k-nearest open jobs for every courier position, without pairing
every courier with every job.

Jobs are indexed on a pyramid of square grids (cell side doubling per level).
A position looks at the 3 x 3 block of cells around its own cell at a level;
every job closer than one cell side is inside that block. The k best
candidates are final once there are k of them and the k-th lies within that
radius; the other positions move to the next, coarser level. The top level
covers all jobs, so every position is answered exactly.

The grid only spans the jobs, so a stray position doesn't make its cells larger. A
position outside their box looks around the nearest point of the box. A job that is
one cell side away from that point is even farther from the position: their squares
add up, as the box is convex.

Two reductions keep candidate lists short: jobs sharing one restaurant point
are equally far from any courier, so only the k lowest job ids per point can
ever be chosen; and each level keeps only a position's k best candidates
(a per-group limit that runs before the shuffle).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.geometry import planar_distance


def _reduce_jobs(jobs: DataFrame, k: int) -> DataFrame:
    per_point = Window.partitionBy("rx", "ry").orderBy("job_id")
    return jobs.withColumn("_r", F.row_number().over(per_point)).filter(F.col("_r") <= k).drop("_r")


def nearest_open_jobs(positions: DataFrame, jobs: DataFrame, k: int) -> DataFrame:
    """For each position (driver_id, x, y), its k nearest jobs (job_id,
    restaurant_id, rx, ry) by planar distance, ties by lower job_id.
    Output: driver_id, rank, job_id, restaurant_id, distance.

    Both inputs are materialised once (reliable checkpoints, so a lost
    executor recomputes nothing upstream); each level then costs one pass
    over the still-open positions and a count of those it settled.
    """
    spark = positions.sparkSession
    pos = positions.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select("driver_id", "x", "y").checkpoint()
    cand_jobs = _reduce_jobs(jobs.filter(F.col("rx").isNotNull() & F.col("ry").isNotNull()), k).checkpoint()
    b = cand_jobs.agg(F.min("rx"), F.max("rx"), F.min("ry"), F.max("ry"), F.count(F.lit(1))).first()
    empty = spark.createDataFrame([], "driver_id bigint, rank int, job_id bigint, restaurant_id bigint, distance double")
    n_jobs = b[4]
    remaining = pos.count()
    if n_jobs == 0 or remaining == 0:
        return empty
    span = max(b[1] - b[0], b[3] - b[2], 1e-9)
    # start where a 3 x 3 block holds about k jobs on average
    base = max(span * math.sqrt(k / (9.0 * n_jobs)), span / 2**20)
    top = max(0, math.ceil(math.log2(span / base)))
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    near_x, near_y = F.greatest(F.least("x", F.lit(b[1])), F.lit(b[0])), F.greatest(F.least("y", F.lit(b[3])), F.lit(b[2]))
    pending = pos.withColumns({"nx": near_x, "ny": near_y})
    answers = []
    for level in range(top + 1):
        side = base * (2**level)
        last = level == top
        jobs_l = cand_jobs.select(
            "job_id", "restaurant_id", "rx", "ry",
            F.floor(F.col("rx") / side).alias("cx"), F.floor(F.col("ry") / side).alias("cy"),
        )
        probes = pending.withColumn("_cx", F.floor(F.col("nx") / side)).withColumn("_cy", F.floor(F.col("ny") / side))
        probes = probes.withColumn("_o", F.explode(block)).select(
            "driver_id", "x", "y", planar_distance(F.col("x"), F.col("y"), F.col("nx"), F.col("ny")).alias("off"), (F.col("_cx") + F.col("_o.dx")).alias("cx"), (F.col("_cy") + F.col("_o.dy")).alias("cy")
        )
        cands = probes.join(jobs_l, ["cx", "cy"]).select(
            "driver_id", "job_id", "restaurant_id",
            planar_distance(F.col("x"), F.col("y"), F.col("rx"), F.col("ry")).alias("distance"), "off",
        )
        w = Window.partitionBy("driver_id").orderBy("distance", "job_id")
        best = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        stats = Window.partitionBy("driver_id")
        best = best.withColumn("_n", F.count(F.lit(1)).over(stats)).withColumn("_far", F.max("distance").over(stats))
        done = F.lit(True) if last else ((F.col("_n") == k) & (F.col("_far") <= F.hypot("off", F.lit(side)) * (1 - 1e-9)))
        settled = best.filter(done).select(
            "driver_id", F.col("rank").cast("int").alias("rank"), "job_id", "restaurant_id", "distance"
        ).checkpoint()
        answers.append(settled)
        if last:
            break
        remaining -= settled.filter(F.col("rank") == 1).count()
        if remaining <= 0:
            break
        pending = pending.join(settled.select("driver_id"), "driver_id", "left_anti")
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out
