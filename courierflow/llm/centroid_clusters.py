"""Clusters of vectors around moving centroids, with exact results.

Most vectors stay with their centroid from round to round. Each vector carries a
lower bound on its distance to every other centroid, and is compared with all of
them only when its own centroid is no longer surely nearer. When a centroid moves,
the bound is loosened by what the move can bring it closer to any point of the
vector's cluster. That follows from a plane through the cluster's centre and the
move, and is less than the length of the move.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierflow.llm.tables import Rounds
from courierflow.llm.vectors import exact_sums, whole_numbers

WIDTH = 64
SCALE = 1024
#: Largest whole number in a vector: squared distances then fit into 64 bits.
MOST = 2**27
CLUSTERS = 8
ROUNDS = 10
#: Bounds are floating point numbers; these shares and lengths cover their rounding.
_SLACK = 1e-9
_MARGIN = 1e-3


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid that moves from ``old`` to ``new`` can come to any
    point within ``radius`` of ``centre``, at most; negative if it leaves them all.

    For a point p, the gain is |p - old| - |p - new|. That is twice the move times
    the distance of p beyond the middle of the move, along the move, over
    |p - old| + |p - new|. Both are bounded over the sphere by its position in the
    plane of its centre and the move.
    """
    step = new - old
    length = math.sqrt(step @ step)
    if not length:
        return 0.0
    beyond = (centre - (old + new) / 2) @ step / length + radius
    reach = math.dist(centre, old) + math.dist(centre, new)
    around = max(length, reach - 2 * radius) if beyond > 0 else reach + 2 * radius
    return min(length, 2 * length * beyond / around)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to its members."""
    k = len(old)
    gains = [max((approach(old[i], radii[i], old[j], new[j]) for j in range(k) if j != i), default=0.0) for i in range(k)]
    return np.array(gains)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point from each centroid."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each point (the lower number at a tie), the squared
    distance to it, the new bound on the others, and which points were compared
    with all centroids. ``bound`` already holds for ``centroids``."""
    cluster, bound = cluster.copy(), bound.copy()
    distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
    unsure = np.sqrt(distance.astype(float)) + _MARGIN >= bound * (1 - _SLACK)
    if unsure.any():
        every = squared_distances(points[unsure], centroids)
        best = every.argmin(axis=1)
        cluster[unsure], distance[unsure] = best, every.min(axis=1)
        every[np.arange(len(every)), best] = np.iinfo(np.int64).max
        bound[unsure] = np.sqrt(every.min(axis=1).astype(float))
    return cluster, distance, bound, unsure


def first_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; at most ``clusters`` rows come
    to the driver."""
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    rows = points.select(order.alias("order"), "point").orderBy("order", "point").limit(clusters).collect()
    return np.array([r.point for r in rows], dtype=np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _reassigned(points: DataFrame, centroids: np.ndarray, loosened: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cluster = batch.column("cluster").to_numpy()
            bound = batch.column("bound").to_numpy() - loosened[cluster]
            cluster, distance, bound, _ = assign(_matrix(batch), centroids, cluster, bound)
            names = batch.schema.names
            new = {"cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance), "bound": pa.array(bound)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names=names)

    return points.mapInArrow(run, points.schema)


def _sums(points: DataFrame) -> dict[int, list[int]]:
    """Per cluster: the sum of its vectors and their number."""

    def compute(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        x, cluster = _matrix(batch), batch.column("cluster").to_numpy()
        return {int(c): np.append(x[cluster == c].sum(axis=0), (cluster == c).sum()) for c in np.unique(cluster)}

    return exact_sums(points.select("point", "cluster"), compute)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """Put each vector of ``width`` finite numbers into one of ``clusters`` clusters.

    Vectors count in whole steps of 1/1024. Each round assigns every vector to its
    nearest centroid (the lower number at a tie), then moves each centroid that has
    vectors to their mean, rounded down. Adds ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` (of the centroid's
    numbers, joined by commas); columns of these names are replaced.

    Rows whose vector is null, has another length, or holds null, anything but
    finite numbers, or numbers beyond 131,072 are left out. Repeated rows all count.
    With fewer vectors than clusters, each starts one. Rows may lack a ``vec_id``.
    """
    added = ["point", "cluster", "distance", "bound", "cluster_inertia", "inertia", "centroid_sha256"]
    old = [f for f in vectors.schema.fields if f.name not in added and f.name != "embedding"]
    schema = StructType(old + StructType.fromDDL("point array<int>, cluster int, distance long, bound double").fields)

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column("embedding"), width, SCALE, MOST)
            n = len(rows)
            point = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, x.ravel().astype(np.int32))
            start = [point, pa.array(np.zeros(n, np.int32)), pa.array(np.zeros(n, np.int64)), pa.array(np.zeros(n))]
            yield pa.RecordBatch.from_arrays([batch.column(f.name).take(pa.array(rows)) for f in old] + start, names=schema.names)

    table = Rounds(vectors.select(*(f.name for f in old), "embedding").mapInArrow(prepared, schema), "points")
    points = table.rows
    centroids = first_centroids(points, clusters)
    if not len(centroids):
        new = StructType.fromDDL("cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
        return vectors.sparkSession.createDataFrame([], StructType(old + new.fields))

    loosened = np.zeros(len(centroids))
    for _ in range(rounds):
        points = table.replace(_reassigned(points, centroids, loosened))
        moved = centroids.copy()
        for c, (*total, n) in _sums(points).items():
            moved[c] = [t // n for t in total]
        radii = np.zeros(len(centroids))
        for r in points.groupBy("cluster").agg(F.max("distance").alias("farthest")).collect():
            radii[r.cluster] = math.sqrt(r.farthest) * (1 + _SLACK)
        loosened = loosening(centroids.astype(float), moved.astype(float), radii)
        centroids = moved
    points = table.replace(_reassigned(points, centroids, loosened))

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.total for r in points.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = F.create_map(*(F.lit(x) for c, total in inertia.items() for x in (c, total)))
    return points.drop("point", "bound").withColumns(
        {
            "cluster_inertia": per_cluster[F.col("cluster")],
            "inertia": F.lit(sum(inertia.values())).cast("long"),
            "centroid_sha256": F.array(*map(F.lit, digests))[F.col("cluster")],
        }
    )
