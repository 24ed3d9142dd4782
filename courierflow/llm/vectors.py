"""Helpers for jobs that go over all vectors with a few matrix operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_numbers(column: pa.Array, width: int, scale: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that hold ``width`` finite numbers, and for each of them
    floor(scale * number) as a matrix. Rows with a result beyond ``most`` are left out."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths().fill_null(-1))
    rows = np.flatnonzero(sizes == width)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = np.floor(flat.reshape(len(rows), width) * scale)
    usable = (np.abs(values) <= most).all(axis=1)
    return rows[usable], values[usable].astype(np.int64)


def exact_sums(rows: DataFrame, compute: Callable[[pa.RecordBatch], dict[int, np.ndarray]]) -> dict[int, list[int]]:
    """Add up whole numbers over all rows, exactly.

    ``compute`` turns a batch into arrays of whole numbers by group. Each task adds
    up its batches; Spark adds up the tasks, entry by entry, so the driver only gets
    as many numbers as the result has.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for group, values in compute(batch).items():
                    values = np.asarray(values).astype(object)
                    totals[group] = totals[group] + values if group in totals else values
        for group, values in totals.items():
            entries = [str(v) for v in values.ravel()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(entries), pa.int32()), pa.array(range(len(entries)), pa.int32()), pa.array(entries)],
                names=["group", "entry", "value"],
            )

    parts = rows.mapInArrow(partial, "group int, entry int, value string")
    sums = parts.groupBy("group", "entry").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found: dict[int, list[int]] = {}
    for r in sums.orderBy("group", "entry").collect():
        found.setdefault(r.group, []).append(int(r.value))
    return found
