"""Streams over small tables built here."""

from datetime import datetime

from courierflow.operators import areas as area_ops
from courierflow.operators.placement import AreaIndex
from courierflow.schemas import TABLES
from courierflow.streaming import jobs as stream_jobs


def _index(spark, *polygons):
    rows = [(i, f"zone {i}", p, datetime(2025, 1, 1)) for i, p in enumerate(polygons, 1)]
    return AreaIndex(area_ops.accepted_areas(area_ops.ingest_areas(spark.createDataFrame(rows, TABLES["delivery_areas"]))))


def test_no_position_while_no_known_courier_is_seen(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    pings = [(1, 7, (0.5, 0.5), datetime(2025, 3, 3, 12))]
    spark.createDataFrame(pings, TABLES["courier_pings"]).write.parquet(landing)
    couriers = spark.createDataFrame([], TABLES["couriers"])
    stream_jobs.stream_courier_positions(spark, landing, couriers, str(tmp_path / "checkpoint"), sink)
    index = _index(spark, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))")
    assert stream_jobs.read_courier_positions(spark, sink, index).collect() == []


def test_stored_index_places_alike_without_parsing_zones_again(spark):
    index = _index(spark, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", "POLYGON((0.2 0.2, 9 0.2, 9 9, 0.2 9, 0.2 0.2))")
    points = spark.createDataFrame([(0.1, 0.1), (0.5, 0.5), (5.0, 5.0), (20.0, 1.0), (None, 1.0)], "x double, y double")
    placed = index.stored().place(points)
    assert sorted(map(str, placed.collect())) == sorted(map(str, index.place(points).collect()))
    assert "polygon_wkt" not in placed._jdf.queryExecution().optimizedPlan().toString()
