"""Zone parsing, strict point-in-zone placement and centroids."""

import pytest
from pyspark.sql import functions as F

from courierflow.operators import areas as area_ops
from courierflow.operators.placement import AreaIndex


def _areas(spark, rows):
    df = spark.createDataFrame(rows, "area_id bigint, name string, polygon_wkt string, created_at timestamp")
    return area_ops.ingest_areas(df)


def test_ingest_statuses_and_canonical_text(spark):
    rows = [
        (1, "Square ", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", None),
        (2, "square", "POLYGON((10 10, 11 10, 11 11, 10 11, 10 10))", None),
        (3, "Open", "POLYGON((0 0, 1 0, 1 1))", None),
        (4, "Words", "POLYGON((0 0, one 0, 1 1, 0 0))", None),
        (5, "Nothing", None, None),
        (6, "Lower", "polygon (( 20 20,21 20,21 21,20 21,20 20 ))", None),
    ]
    out = {r.area_id: r for r in _areas(spark, rows).collect()}
    assert out[1].status == "accepted" and out[1].name == "Square"
    assert out[2].status == "repeated_name"
    assert out[3].status == out[4].status == out[5].status == "bad_polygon"
    assert out[6].status == "accepted"
    assert (out[1].min_x, out[1].min_y, out[1].max_x, out[1].max_y) == (0, 0, 4, 4)
    wkt = {r.area_id: r.area_wkt for r in area_ops.area_polygons(area_ops.accepted_areas(_areas(spark, rows))).collect()}
    assert wkt[6] == "POLYGON((20.000000 20.000000, 21.000000 20.000000, 21.000000 21.000000, 20.000000 21.000000, 20.000000 20.000000))"


def test_strict_containment_with_hole_and_edges(spark):
    areas = area_ops.accepted_areas(
        _areas(spark, [(1, "sq", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", None)])
    )
    pts = spark.createDataFrame(
        [(1, 3.0, 3.0), (2, 4.0, 2.0), (3, 1.5, 1.5), (4, 5.0, 5.0), (5, 0.0, 0.0), (6, 2.0, 1.5), (7, None, None)],
        "pid long, x double, y double",
    )
    placed = {r.pid: (r.area_id, r.n_matches) for r in AreaIndex(areas, cell=1.5).place(pts).collect()}
    assert placed == {1: (1, 1), 2: (None, 0), 3: (None, 0), 4: (None, 0), 5: (None, 0), 6: (None, 0), 7: (None, 0)}


def test_overlap_takes_lowest_and_counts_all(spark):
    areas = area_ops.accepted_areas(
        _areas(
            spark,
            [(7, "a", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))", None), (3, "b", "POLYGON((2 2, 6 2, 6 6, 2 6, 2 2))", None)],
        )
    )
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.0, 1.0), (3, 5.0, 5.0)], "pid long, x double, y double")
    idx = AreaIndex(areas, cell=0.7)
    placed = {r.pid: (r.area_id, r.n_matches) for r in idx.place(pts).collect()}
    assert placed == {1: (3, 2), 2: (7, 1), 3: (3, 1)}
    every = sorted((r.pid, r.area_id) for r in idx.place_all(pts).collect())
    assert every == [(1, 3), (1, 7), (2, 7), (3, 3)]


def test_grid_and_single_cell_index_agree(spark):
    areas = area_ops.accepted_areas(
        _areas(
            spark,
            [
                (1, "u", "POLYGON((0 0, 64 0, 64 64, 48 64, 48 16, 16 16, 16 64, 0 64, 0 0))", None),
                (2, "h", "POLYGON((70 0, 90 0, 90 20, 70 20, 70 0), (75 5, 80 5, 80 10, 75 10, 75 5))", None),
            ],
        )
    )
    pts = spark.range(0, 4000).select(
        F.col("id").alias("pid"), ((F.col("id") * 37) % 100 + 0.5).cast("double").alias("x"),
        ((F.col("id") * 53) % 70 + 0.25).cast("double").alias("y"),
    )
    fine = {(r.pid, r.area_id) for r in AreaIndex(areas, cell=3.0).place(pts).collect()}
    coarse = {(r.pid, r.area_id) for r in AreaIndex(areas, cell=1000.0).place(pts).collect()}
    assert fine == coarse


def test_u_shape_centroid_lies_in_notch(spark):
    rows = [(1, "u", "POLYGON((0 0, 64 0, 64 64, 48 64, 48 16, 16 16, 16 64, 0 64, 0 0))", None)]
    c = area_ops.area_centroids(area_ops.accepted_areas(_areas(spark, rows))).first()
    assert abs(c.centroid_x - 32) < 1e-9 and abs(c.centroid_y - 27.2) < 1e-9


def test_centroid_ignores_orientation_and_subtracts_holes(spark):
    rows = [
        (1, "cw", "POLYGON((0 0, 0 4, 4 4, 4 0, 0 0), (0 0, 2 0, 2 2, 0 2, 0 0))", None),
        (2, "ccw", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (0 0, 0 2, 2 2, 2 0, 0 0))", None),
    ]
    out = {r.area_id: (r.centroid_x, r.centroid_y) for r in area_ops.area_centroids(area_ops.accepted_areas(_areas(spark, rows))).collect()}
    expected = ((16 * 2 - 4 * 1) / 12, (16 * 2 - 4 * 1) / 12)
    for v in out.values():
        assert abs(v[0] - expected[0]) < 1e-9 and abs(v[1] - expected[1]) < 1e-9


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_zones_of_all_sizes_share_an_index(spark, limit):
    """A zone around the world has no more cells than a small one."""
    sizes = {1: 180.0, 2: 5.0, 3: 0.02, 4: 0.0001}
    zones = [(i, [[(-s, -s), (s, -s), (s, s), (-s, s), (-s, -s)]], -s, -s, s, s) for i, s in sizes.items()]
    index = AreaIndex(spark.createDataFrame(zones, "area_id long, rings array<array<struct<x:double,y:double>>>, min_x double, min_y double, max_x double, max_y double"), broadcast_limit=limit)
    assert index.rows <= 4 * 18**2 and len(index.indexes) == 3
    points = [(0.0, 0.0), (0.01, -0.01), (3.0, 4.9), (179.0, -100.0), (181.0, 0.0), (None, 1.0), (5.0, 0.0)]
    placed = index.place(spark.createDataFrame([(n, *p) for n, p in enumerate(points)], "n int, x double, y double"))
    assert sorted(((r.n, r.area_id, r.n_matches) for r in placed.collect()), key=str) == [(0, 1, 4), (1, 1, 3), (2, 1, 2), (3, 1, 1), (4, None, 0), (5, None, 0), (6, 1, 1)]
