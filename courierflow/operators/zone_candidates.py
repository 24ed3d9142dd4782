"""Where to open new zones: patches of busy grid cells that no zone covers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATCHES = "rank int, n_cells long, n_jobs long, min_x double, min_y double, max_x double, max_y double"


def join_cells(cells: set[tuple[int, int]]) -> list[set[tuple[int, int]]]:
    """Group cells that are connected through shared edges."""
    left, patches = set(cells), []
    while left:
        patch, edge = set(), [left.pop()]
        while edge:
            x, y = edge.pop()
            patch.add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
            left -= near
            edge.extend(near)
        patches.append(patch)
    return patches


def busy_patches(points: DataFrame, cell: str = "0.01", min_share: str = "0.005") -> DataFrame:
    """Patches of cells that each hold at least ``min_share`` of all points (``x, y``).

    ``cell`` (degrees) and ``min_share`` are exact decimals. Points are counted per cell
    by Spark; at most 1 / ``min_share`` cells are busy, and only those are joined into
    patches here. The patch with most points comes first, then the westernmost.
    """
    side, share = Decimal(cell), Decimal(min_share)
    if side <= 0 or not Decimal("0.0001") <= share <= 1:
        raise ValueError("cell must be above 0, and min_share from 0.0001 to 1")

    def index(column: str):
        return F.floor(F.col(column).cast("decimal(20,12)") / F.lit(side)).cast("long").alias(column)

    counts = points.where("x is not null and y is not null").groupBy(index("x"), index("y")).agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    busy = {(r.x, r.y): r.n for r in counts.where(F.col("n") >= F.lit(share * total)).collect()}
    patches = sorted(join_cells(set(busy)), key=lambda patch: (-sum(busy[c] for c in patch), min(patch)))
    rows = []
    for rank, patch in enumerate(patches, 1):
        xs, ys = [x for x, _ in patch], [y for _, y in patch]
        bounds = (min(xs), min(ys), max(xs) + 1, max(ys) + 1)
        rows.append((rank, len(patch), sum(busy[c] for c in patch), *(float(b * side) for b in bounds)))
    return points.sparkSession.createDataFrame(rows, PATCHES)
