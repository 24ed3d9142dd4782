"""Planar geometry as Spark column expressions (x is longitude, y latitude).

Polygons are ``array<array<struct<x,y>>>`` (shell first, then holes). The
point-in-polygon rule is strict: a point is inside when it lies strictly
inside the shell and outside every hole; a point on any edge or vertex is in
neither. All expressions are higher-order functions over the polygon's edge
arrays, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierflow.functions.structs import fields

# Largest |cross product| still treated as "on the edge line". Coordinates
# with six decimals give a cross product that is either exactly 0 or a
# multiple of 1e-12, so this threshold separates them cleanly.
ON_EDGE_EPS = 1e-13


def ring_edges(rings: Column) -> Column:
    """Edges of each ring: ``array<array<struct<x1,y1,x2,y2>>>``."""
    return F.transform(
        rings,
        lambda r: F.zip_with(
            F.slice(r, 1, F.size(r) - 1),
            F.slice(r, 2, F.size(r) - 1),
            lambda a, b: fields(x1=a["x"], y1=a["y"], x2=b["x"], y2=b["y"]),
        ),
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """The ray from the point towards +x crosses edge ``e`` (half-open in y)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return (
        (F.abs(cross) <= F.lit(ON_EDGE_EPS))
        & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
    )


def _inside_ring(ring_edges_col: Column, px: Column, py: Column) -> Column:
    return F.size(F.filter(ring_edges_col, lambda e: _crosses(e, px, py))) % 2 == 1


def contains(edges: Column, px: Column, py: Column) -> Column:
    """Strict point-in-polygon over the polygon's ring edges."""
    on_boundary = F.exists(F.flatten(edges), lambda e: _on_edge(e, px, py))
    in_shell = _inside_ring(edges[0], px, py)
    in_hole = F.exists(F.slice(edges, 2, F.greatest(F.size(edges) - 1, F.lit(1))), lambda r: _inside_ring(r, px, py))
    return (~on_boundary) & in_shell & ~in_hole


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Signed area and first moments of a ring about the origin (ox, oy)."""
    edges = F.zip_with(
        F.slice(ring, 1, F.size(ring) - 1),
        F.slice(ring, 2, F.size(ring) - 1),
        lambda a, b: fields(x1=a["x"] - ox, y1=a["y"] - oy, x2=b["x"] - ox, y2=b["y"] - oy),
    )
    zero = fields(a=F.lit(0.0), sx=F.lit(0.0), sy=F.lit(0.0))

    def step(acc: Column, e: Column) -> Column:
        c = e["x1"] * e["y2"] - e["x2"] * e["y1"]
        return fields(a=acc["a"] + c, sx=acc["sx"] + (e["x1"] + e["x2"]) * c, sy=acc["sy"] + (e["y1"] + e["y2"]) * c)

    return F.aggregate(
        edges, zero, step, lambda s: fields(a=s["a"] / 2, sx=s["sx"] / 6, sy=s["sy"] / 6)
    )


def centroid(rings: Column) -> Column:
    """Area-weighted centroid ``struct<x,y>``: shell minus holes, whatever the
    ring orientation. It may lie outside a concave polygon."""
    ox = rings[0][0]["x"]
    oy = rings[0][0]["y"]
    stats = F.transform(
        rings,
        lambda r, i: fields(w=F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)), m=_ring_moments(r, ox, oy)),
    )
    zero = fields(area=F.lit(0.0), mx=F.lit(0.0), my=F.lit(0.0))

    def step(acc: Column, s: Column) -> Column:
        sign = F.signum(s["m"]["a"])
        return fields(
            area=acc["area"] + s["w"] * F.abs(s["m"]["a"]),
            mx=acc["mx"] + s["w"] * sign * s["m"]["sx"],
            my=acc["my"] + s["w"] * sign * s["m"]["sy"],
        )

    total = F.aggregate(stats, zero, step)
    return F.struct(
        (ox + F.try_divide(total["mx"], total["area"])).alias("x"),
        (oy + F.try_divide(total["my"], total["area"])).alias("y"),
    )


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt(dx^2 + dy^2), in the units of the coordinates (degrees here)."""
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)
