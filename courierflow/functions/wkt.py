"""Well-known-text points and polygons as Spark column expressions.

Parsing and printing use only built-in functions (regular expressions,
``split``, ``transform``), so they run inside the JVM on every executor.
Keyword case and white space are ignored on input; output is canonical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierflow.functions.structs import fields

# A decimal number as accepted in coordinates.
NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
PAIR_PATTERN = rf"^\s*({NUMBER})\s+({NUMBER})\s*$"
POINT_PATTERN = rf"(?i)^\s*POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*$"


def point_x(wkt: Column) -> Column:
    """Longitude of a ``POINT(x y)`` text, NULL unless the text is a point."""
    return F.when(wkt.rlike(POINT_PATTERN), F.regexp_extract(wkt, POINT_PATTERN, 1).cast("double"))


def point_y(wkt: Column) -> Column:
    """Latitude of a ``POINT(x y)`` text, NULL unless the text is a point."""
    return F.when(wkt.rlike(POINT_PATTERN), F.regexp_extract(wkt, POINT_PATTERN, 2).cast("double"))


def polygon_rings(wkt: Column) -> Column:
    """Rings of a polygon text as ``array<array<struct<x,y>>>``, shell first.

    NULL when the text is not a well-formed polygon of numeric pairs. Ring
    closure and length are checked by :func:`rings_valid`. The text is cut into
    rings and pairs first, and patterns are matched on single pairs only, so a
    polygon may have any number of points.
    """
    body = F.regexp_extract(wkt, r"(?is)^\s*POLYGON\s*\((.*)\)\s*$", 1)
    ring_texts = F.regexp_extract_all(body, F.lit(r"\(([^()]*)\)"), 1)
    between = F.regexp_replace(F.regexp_replace(body, r"\([^()]*\)", "()"), r"\s+", "")
    separated = between == F.array_join(F.transform(ring_texts, lambda _: F.lit("()")), ",")
    rings = F.transform(
        ring_texts,
        lambda ring: F.transform(
            F.split(ring, ","),
            lambda pair: fields(
                x=F.regexp_extract(pair, PAIR_PATTERN, 1).try_cast("double"),
                y=F.regexp_extract(pair, PAIR_PATTERN, 2).try_cast("double"),
            ),
        ),
    )
    numeric = F.forall(rings, lambda ring: F.forall(ring, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    return F.when((F.size(ring_texts) > 0) & separated & numeric, rings)


def rings_valid(rings: Column) -> Column:
    """Every ring has at least four points and ends where it starts."""
    return (F.size(rings) >= 1) & F.forall(
        rings,
        lambda r: (F.size(r) >= 4) & (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"]),
    )


def format_coord(c: Column) -> Column:
    return F.format_string("%.6f", c)


def polygon_wkt(rings: Column) -> Column:
    """Canonical text: ``POLYGON((x y, ...), (...))`` with six decimals."""
    ring_text = F.transform(
        rings,
        lambda r: F.concat(
            F.lit("("),
            F.array_join(F.transform(r, lambda p: F.concat_ws(" ", format_coord(p["x"]), format_coord(p["y"]))), ", "),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("POLYGON("), F.array_join(ring_text, ", "), F.lit(")"))


def point_wkt(x: Column, y: Column) -> Column:
    """Canonical text: ``POINT(x y)`` with six decimals."""
    return F.concat(F.lit("POINT("), format_coord(x), F.lit(" "), format_coord(y), F.lit(")"))
