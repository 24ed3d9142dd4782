"""Point-in-area placement as a grid-cell equi-join.

Each accepted area's bounding box is cut into square cells; a cell row holds
the areas whose box touches it, with their edge arrays. A point computes its
cell and joins on it, so no (point, area) pair is produced twice and no theta
join is needed. The exact strict containment test then runs over the few
candidate areas of that cell, inside the same row.

Cells are as large as an area needs: their side doubles until the area's box
spans at most ``MOST_CELLS`` of them each way, so a zone around the whole world
has no more cells than a small one. Areas of one cell side form one index, and a
point looks into each of the few that exist.

The index grows with the number of areas and their edges, not with points. Its
size in bytes is measured before it is broadcast; above the limit the join falls
back to a shuffle on the cell key, where adaptive execution splits hot cells.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions import geometry

DEFAULT_CELL = 0.01  # degrees
MOST_CELLS = 16
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_EDGE_BYTES, _ROW_BYTES = 48, 200  # in memory, rounded up


class AreaIndex:
    """Cells of the accepted areas, ready to join points against."""

    def __init__(self, accepted: DataFrame, cell: float = DEFAULT_CELL, broadcast_limit: int = BROADCAST_LIMIT_BYTES):
        span = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
        doublings = F.greatest(F.ceil(F.log2(span / (cell * MOST_CELLS))), F.lit(0))
        sized = accepted.withColumn("side", F.lit(cell) * F.pow(F.lit(2.0), F.coalesce(doublings, F.lit(0))))
        sized = sized.withColumn("edges", geometry.ring_edges(F.col("rings")))

        def reach(axis: str):
            return F.sequence(F.floor(F.col(f"min_{axis}") / F.col("side")), F.floor(F.col(f"max_{axis}") / F.col("side")))

        cells = sized.select("side", "area_id", "edges", "min_x", "min_y", "max_x", "max_y", F.explode(reach("x")).alias("cx"), reach("y").alias("cys"))
        cells = cells.withColumn("cy", F.explode("cys")).drop("cys")
        edges = F.aggregate("edges", F.lit(0), lambda n, ring: n + F.size(ring))
        sizes = cells.groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.sum(edges * _EDGE_BYTES + _ROW_BYTES).alias("bytes")).collect()
        self.rows = sum(r.rows for r in sizes)
        self.indexes = []
        for r in sorted(sizes):  # one for each cell side
            candidates = F.collect_list(F.struct("area_id", "min_x", "min_y", "max_x", "max_y", "edges"))
            index = cells.where(F.col("side") == r.side).groupBy("cx", "cy").agg(candidates.alias("cands"))
            self.indexes.append((r.side, index, r.bytes <= broadcast_limit / len(sizes)))

    def stored(self) -> AreaIndex:
        """The same index with its cells computed once, for streams, which use it anew in
        every micro-batch."""
        found = copy(self)
        found.indexes = [(side, index.checkpoint(), small) for side, index, small in self.indexes]
        return found

    def _joined(self, points: DataFrame, x: str, y: str) -> DataFrame:
        px, py = F.col(x), F.col(y)
        joined = points.withColumn("_matches", F.array().cast("array<bigint>"))
        for side, index, small in self.indexes:
            cell = {"_cx": F.floor(px / side), "_cy": F.floor(py / side)}
            renamed = index.withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
            renamed = F.broadcast(renamed) if small else renamed
            matches = F.filter(
                F.coalesce(F.col("cands"), F.array()),
                lambda a: px.between(a["min_x"], a["max_x"])
                & py.between(a["min_y"], a["max_y"])
                & geometry.contains(a["edges"], px, py),
            )
            found = F.concat("_matches", F.transform(matches, lambda a: a["area_id"]))
            joined = joined.withColumns(cell).join(renamed, ["_cx", "_cy"], "left").withColumn("_matches", found).drop("_cx", "_cy", "cands")
        return joined.withColumn("_matches", F.array_sort("_matches"))

    def place(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Add ``area_id`` (lowest containing area, NULL if none) and
        ``n_matches`` (number of containing areas) to every point row."""
        j = self._joined(points, x, y)
        return j.withColumn("area_id", F.get(F.col("_matches"), 0)).withColumn(
            "n_matches", F.size("_matches").cast("int")
        ).drop("_matches")

    def place_all(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """One row per (point, containing area); points outside every area drop out."""
        j = self._joined(points, x, y)
        return j.withColumn("area_id", F.explode("_matches")).drop("_matches")
