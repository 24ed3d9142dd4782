"""Delivery zones: parse submitted polygons, and derive map geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions import geometry, wkt
from courierflow.sources.versions import write_version


def ingest_areas(raw: DataFrame) -> DataFrame:
    """Typed areas from ``(area_id, name, polygon_wkt)``.

    status is 'bad_polygon' for a NULL or malformed polygon (not a POLYGON of
    closed rings of at least four numeric pairs), else 'repeated_name' when a
    lower area_id with a valid polygon has the same trimmed, case-folded name,
    else 'accepted'. Accepted rows carry their rings and shell bounding box.
    """
    parsed = raw.select(
        "area_id",
        F.trim("name").alias("name"),
        wkt.polygon_rings(F.col("polygon_wkt")).alias("_rings"),
    )
    valid = F.col("_rings").isNotNull() & wkt.rings_valid(F.col("_rings"))
    parsed = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    by_name = Window.partitionBy(F.lower("name"))
    parsed = parsed.withColumn("_first_valid", F.min(F.when(F.col("_valid"), F.col("area_id"))).over(by_name))
    status = (
        F.when(~F.col("_valid"), F.lit("bad_polygon"))
        .when(F.col("area_id") > F.col("_first_valid"), F.lit("repeated_name"))
        .otherwise(F.lit("accepted"))
    )
    parsed = parsed.withColumn("status", status)
    ok = F.col("status") == "accepted"
    shell = F.col("_rings")[0]
    return parsed.select(
        "area_id",
        "name",
        "status",
        F.when(ok, F.col("_rings")).alias("rings"),
        F.when(ok, F.array_min(F.transform(shell, lambda p: p["x"]))).alias("min_x"),
        F.when(ok, F.array_min(F.transform(shell, lambda p: p["y"]))).alias("min_y"),
        F.when(ok, F.array_max(F.transform(shell, lambda p: p["x"]))).alias("max_x"),
        F.when(ok, F.array_max(F.transform(shell, lambda p: p["y"]))).alias("max_y"),
    )


def accepted_areas(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("status") == "accepted").drop("status")


def area_polygons(accepted: DataFrame) -> DataFrame:
    """Name and canonical WKT of each accepted area."""
    return accepted.select("area_id", "name", wkt.polygon_wkt(F.col("rings")).alias("area_wkt"))


def area_centroids(accepted: DataFrame) -> DataFrame:
    """Area-weighted centroid of each accepted area (may lie outside it)."""
    c = geometry.centroid(F.col("rings"))
    return accepted.select("area_id", c["x"].alias("centroid_x"), c["y"].alias("centroid_y"))


def write_areas(ingested: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write accepted areas as a typed table and quarantine the rest, each as
    a new version of its table."""
    write_version(ingested.filter(F.col("status") == "accepted").drop("status"), accepted_path)
    write_version(ingested.filter(F.col("status") != "accepted").select("area_id", "name", "status"), rejected_path)
