"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by its nearest reference points, the pivots. Vectors that
point the same way have nearly the same nearest pivots. Those that share enough of
them are retrieved from inverted lists of the pivots, and only they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.components import connected_components
from courierflow.llm.tables import kept

LEAST_COSINE = 0.93
#: Rows from which pivots are drawn, at most; they are chosen by a hash of their id.
PIVOT_SAMPLE = 4_096
#: Nearest pivots that describe a vector, and how many of them a pair must share.
NEAREST = 12
SHARED = 5
#: Entries of a list that meet in one task; longer lists are dealt out as pairs of
#: blocks, so a hot pivot never meets in one task.
BLOCK = 1_024


def unit_vectors(column: pa.Array) -> pa.Array:
    """Each vector scaled to length one, as the bytes of its doubles. Null for vectors
    that are null, empty or zero, or hold anything but finite numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths().fill_null(0))
    rows, units = [np.zeros(0, dtype=np.int64)], [pa.array([], pa.binary())]
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        x = column.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(at), size)
        top = np.abs(x).max(axis=1)
        usable = np.isfinite(top) & (top > 0)
        x = x[usable] / top[usable, None]
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        fixed = pa.Array.from_buffers(pa.binary(8 * size), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))])
        rows.append(at[usable])
        units.append(fixed.cast(pa.binary()))
    place = np.full(len(column), -1)
    place[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
    return pa.concat_arrays(units).take(pa.array(place, mask=place < 0))


class Pivots(NamedTuple):
    """Reference points in a fixed order, those near to few vectors first."""

    points: np.ndarray

    def nearest(self, units: np.ndarray) -> np.ndarray:
        """Numbers of each vector's nearest pivots, in the fixed order."""
        closeness = -(units @ self.points.T)
        n = min(NEAREST, len(self.points))
        return np.sort(np.argpartition(closeness, n - 1, axis=1)[:, :n], axis=1)


def choose_pivots(classes: DataFrame) -> Pivots:
    """Pivots spread over the data: from a bounded sample, each next one is the vector
    farthest from those already chosen. Their number grows with the square root of that
    of the vectors, up to half of the sample, so that lists grow more slowly than the table."""
    rows = classes.select("unit").orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect()
    sample = [np.frombuffer(r.unit) for r in rows]
    width = max(map(len, sample), default=0)
    if not width:
        return Pivots(np.zeros((0, 0)))
    points = np.array([x for x in sample if len(x) == width])
    wanted = min(len(points), PIVOT_SAMPLE // 2, max(2 * NEAREST, int(4 * classes.count() ** 0.5)))
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < wanted:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    pivots = Pivots(points[chosen])
    popular = np.bincount(pivots.nearest(points).ravel(), minlength=len(chosen))
    return Pivots(pivots.points[np.argsort(popular, kind="stable")])


def pivot_lists(classes: DataFrame, pivots: Pivots) -> DataFrame:
    """The inverted lists: one row per vector and pivot. Two vectors that share enough
    pivots also share one of the first few in the fixed order, so only these have lists."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_048):
                part = batch.slice(start, 2_048)
                units = part.column("unit")
                sizes = np.array([len(u) // 8 for u in units.to_pylist()])
                at, pivot, near = [], [], []
                same = np.flatnonzero(sizes == pivots.points.shape[1])
                if len(same):
                    found = pivots.nearest(np.frombuffer(b"".join(units.take(pa.array(same)).to_pylist())).reshape(len(same), -1)).astype("<i4")
                    first = found[:, : max(1, found.shape[1] - SHARED + 1)]
                    at += np.repeat(same, first.shape[1]).tolist()
                    pivot += first.ravel().tolist()
                    near += [row.tobytes() for row in found for _ in range(first.shape[1])]
                # Vectors of another length than the pivots share one list for each length.
                for i in np.flatnonzero(sizes != pivots.points.shape[1]).tolist():
                    at.append(i)
                    pivot.append(-int(sizes[i]))
                    near.append(np.array([pivot[-1]], dtype="<i4").tobytes())
                columns = [part.column(c).take(pa.array(at, pa.int64())) for c in ("id", "label", "copies", "unit")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(near, pa.binary()), pa.array(pivot, pa.int32())], names=["id", "label", "copies", "unit", "near", "pivot"])

    return classes.select("id", "label", "copies", "unit").mapInArrow(listed, "id long, label long, copies long, unit binary, near binary, pivot int")


def retrieved(near: np.ndarray, pivot: int) -> np.ndarray:
    """Which pairs share enough pivots, of which ``pivot`` is the first in the fixed
    order: each pair is retrieved from one list only."""
    known, column = np.unique(near, return_inverse=True)
    has = np.zeros((len(near), len(known)), dtype=np.float32)
    has[np.arange(len(near))[:, None], column.reshape(near.shape)] = 1
    earlier = has[:, known < pivot]
    return (has @ has.T >= min(SHARED, near.shape[1])) & (earlier @ earlier.T == 0)


def _compare(group: pa.Table) -> pa.Table:
    """Links within a list, added up: for each vector that has any, how many rows it
    links with here and the smallest id that it reaches."""
    pivot, low, high = (group[c][0].as_py() for c in ("pivot", "low", "high"))
    ids, own = group["id"].to_numpy(), group["own"].to_numpy()
    near = np.frombuffer(b"".join(group["near"].to_pylist()), dtype="<i4").reshape(len(ids), -1)
    pairs = retrieved(near, pivot)
    np.fill_diagonal(pairs, False)
    if low != high:
        pairs &= own[:, None] != own[None, :]
    some = np.flatnonzero(pairs.any(axis=1))
    ids, pairs = ids[some], pairs[np.ix_(some, some)]
    units = np.frombuffer(b"".join(group["unit"].take(pa.array(some)).to_pylist())).reshape(len(some), -1) if len(some) else np.zeros((0, 1))
    linked = pairs & (units @ units.T >= LEAST_COSINE)
    others = linked @ group["copies"].to_numpy()[some]
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    found = others > 0
    return pa.table({"id": ids[found], "others": others[found].astype(np.int64), "least": least[found]})


def links(classes: DataFrame, pivots: Pivots) -> DataFrame:
    """``id, others, least`` of the classes that are linked, in one row for each list."""
    lists = kept(pivot_lists(classes, pivots), "pivot-lists")
    blocks = lists.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        lists.join(blocks, ["label", "pivot"])
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    return dealt.drop("blocks", "other").groupBy("label", "pivot", "low", "high").applyInArrow(_compare, "id long, others long, least long")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.93.

    Takes ``vec_id, embedding, label``. Returns for each row ``vec_id, n_links`` (other
    rows linked directly), ``component_id`` (smallest linked id) and ``kept``. Equal
    directions are one class, so copies are never paired up. Rows without a label or id and
    vectors that are null, zero or hold anything but finite numbers link with nothing.
    Rows that repeat an id are rows like others, and link if their vectors do.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), unit_vectors(batch.column("embedding"))], names=["vec_id", "label", "unit"])

    columns = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = columns.mapInArrow(scaled, "vec_id long, label long, unit binary")
    rows = kept(rows.withColumn("unit", F.expr("if(vec_id is null or label is null, null, unit)")), "unit-vectors")
    usable = rows.where("unit is not null")
    classes = kept(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    # Rows that repeat an id with another vector may share it as their smallest id.
    names = classes.groupBy("id").count().where("count > 1")
    if not names.isEmpty():
        classes = kept(classes.withColumn("vec_id", F.col("id")).withColumn("id", F.xxhash64("label", "unit")), "vector-classes")
    else:
        classes = classes.withColumn("vec_id", F.col("id"))
    found = kept(links(classes, choose_pivots(classes)), "vector-links")
    reached = found.groupBy("id").agg(F.sum("others").alias("others"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    joined = classes.join(reached, "id", "left").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = joined.join(smallest, "component").select("label", "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return (
        rows.join(known, ["label", "unit"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
