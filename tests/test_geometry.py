"""Projection, parsing and strict point-in-polygon containment."""

import json

import pytest
from pyspark.sql import functions as F

from cellscope.functions import geometry as geo
from cellscope.functions.projection import project_laea
from cellscope.operators.spatial import points_in_polygons
from cellscope.plans.geography import lau_geometry_summary, validate_boundaries


def test_projection_control_points(spark):
    x1, y1 = project_laea(F.lit(10.0), F.lit(52.0))
    x2, y2 = project_laea(F.lit(5.0), F.lit(50.0))
    x3, _ = project_laea(F.lit(None).cast("double"), F.lit(50.0))
    row = spark.range(1).select(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
                                x3.alias("x3")).first()
    assert row.x1 == pytest.approx(4321000.0, abs=1e-6)
    assert row.y1 == pytest.approx(3210000.0, abs=1e-6)
    assert row.x2 == pytest.approx(3962799.45, abs=0.01)
    assert row.y2 == pytest.approx(2999718.85, abs=0.01)
    assert row.x3 is None


def box(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


SHAPES = [("A", [[box(0, 0, 10, 10), box(4, 4, 6, 6)]]), ("B", [[box(10, 0, 20, 10)], [box(30, 0, 35, 5)]])]

CASES = {(2, 2): "A", (2, 4): "A", (15, 5): "B", (32, 2): "B", (5, 5): None, (4, 5): None, (0, 5): None,
         (5, 10): None, (0, 0): None, (10, 5): None, (-1, 0): None, (25, 5): None}


@pytest.mark.parametrize("tile,band", [(3.0, 1.0), (7.0, 2.5), (100.0, 50.0), (1.0, 0.5)])
def test_containment_is_strict_and_tile_independent(spark, tile, band):
    areas = spark.createDataFrame(SHAPES, "id STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    points = spark.createDataFrame([(float(x), float(y)) for x, y in CASES] + [(None, 1.0)], "x DOUBLE, y DOUBLE")
    inside = points_in_polygons(points, areas, ["id"], tile_size=tile, band_height=band).collect()
    got = {(r.x, r.y): r.id for r in inside}
    expected = {(float(x), float(y)): a for (x, y), a in CASES.items() if a}
    assert got == expected


def test_overlapping_areas_both_match(spark):
    areas = spark.createDataFrame([("P", [[box(0, 0, 10, 10)]]), ("Q", [[box(5, 5, 15, 15)]])],
                                  "id STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    points = spark.createDataFrame([(7.0, 7.0), (7.0, 7.0)], "x DOUBLE, y DOUBLE")
    got = sorted(r.id for r in points_in_polygons(points, areas, ["id"], tile_size=4.0, band_height=1.0).collect())
    assert got == ["P", "Q"]


def test_concave_polygon(spark):
    concave = [[[[0.0, 0.0], [70.0, 0.0], [70.0, 60.0], [35.0, 25.0], [0.0, 60.0], [0.0, 0.0]]]]
    areas = spark.createDataFrame([("C", concave)], "id STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    points = spark.createDataFrame([(35.0, 40.0), (35.0, 10.0), (5.0, 50.0), (10.0, 50.0)], "x DOUBLE, y DOUBLE")
    got = {(r.x, r.y) for r in points_in_polygons(points, areas, ["id"], tile_size=20.0, band_height=5.0).collect()}
    assert got == {(35.0, 10.0), (5.0, 50.0)}


def features(spark, rows):
    return spark.createDataFrame(rows, "gisco_id STRING, cntr_code STRING, lau_name STRING, pop_2021 BIGINT, "
                                       "area_km2 DOUBLE, geometry STRUCT<type: STRING, coordinates: STRING>")


def test_parse_and_summary(spark):
    poly = json.dumps([box(0, 0, 10, 10), box(4, 4, 6, 6)])
    multi = json.dumps([[box(0, 0, 2, 2)], [box(5, 5, 6, 6)]])
    df = features(spark, [("EE_1", "EE", "a", None, None, ("Polygon", poly)),
                          ("EE_2", "EE", "b", None, None, ("MultiPolygon", multi))])
    rows = {r.gisco_id: r for r in lau_geometry_summary(df).collect()}
    assert (rows["EE_1"].n_parts, rows["EE_1"].n_rings, rows["EE_1"].n_vertices) == (1, 2, 10)
    assert rows["EE_1"].area_m2 == pytest.approx(96.0)
    assert (rows["EE_2"].n_parts, rows["EE_2"].n_rings) == (2, 2)
    assert rows["EE_2"].area_m2 == pytest.approx(5.0)
    assert (rows["EE_2"].min_x, rows["EE_2"].max_y) == (0.0, 6.0)


def test_validate_boundaries_flags(spark):
    # Deliberately broken boundary texts, made up for the test.
    open_ring = json.dumps([[[0, 0], [1, 0], [1, 1], [0, 1]]])
    short_ring = json.dumps([[[0, 0], [1, 0], [0, 0]]])
    df = features(spark, [
        ("EE_1", "EE", "ok", None, None, ("Polygon", json.dumps([box(0, 0, 1, 1)]))),
        ("EE_2", "EE", "open", None, None, ("Polygon", open_ring)),
        ("EE_3", "EE", "short", None, None, ("Polygon", short_ring)),
        ("EE_4", "EE", "bad text", None, None, ("Polygon", "[[[0, 0], [1")),
        ("LV_5", "EE", "prefix", None, None, ("Point", "[0, 0]")),
        ("EE_6", "EE", "depth", None, None, ("MultiPolygon", json.dumps([box(0, 0, 1, 1)]))),
    ])
    got = {r.gisco_id: (r.type_ok, r.parsed, r.rings_closed, r.rings_long_enough, r.id_prefix_ok)
           for r in validate_boundaries(df).collect()}
    assert got == {
        "EE_1": (True, True, True, True, True),
        "EE_2": (True, True, False, True, True),
        "EE_3": (True, True, True, False, True),
        "EE_4": (True, False, False, False, True),
        "LV_5": (False, False, False, False, False),
        "EE_6": (True, False, False, False, True),
    }


def test_polygon_and_multipolygon_parse_to_same_depth(spark):
    df = spark.createDataFrame([("Polygon", json.dumps([box(0, 0, 1, 1)])),
                                ("MultiPolygon", json.dumps([[box(0, 0, 1, 1)]]))], "t STRING, c STRING")
    rows = df.select(geo.parse_parts("t", "c").alias("p")).collect()
    assert rows[0].p == rows[1].p


def test_huge_part_uses_coarse_tiles(spark):
    # A part far larger than every grid level falls back to one tile and still matches exactly.
    areas = spark.createDataFrame([("W", [[box(-5e6, -5e6, 5e6, 5e6)]]), ("S", [[box(0, 0, 10, 10)]])],
                                  "id STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    points = spark.createDataFrame([(5.0, 5.0), (4e6, -4e6), (6e6, 0.0)], "x DOUBLE, y DOUBLE")
    got = sorted((r.x, r.y, r.id) for r in points_in_polygons(points, areas, ["id"], tile_size=1.0,
                                                                 band_height=1e5).collect())
    assert got == [(5.0, 5.0, "S"), (5.0, 5.0, "W"), (4e6, -4e6, "W")]


def test_points_keep_longitude_as_x(spark):
    from cellscope.functions.projection import with_points

    df = spark.createDataFrame([(24.75, 59.44), (None, 59.0)], "longitude DOUBLE, latitude DOUBLE")
    rows = with_points(df).collect()
    assert (rows[0].point.x, rows[0].point.y) == (24.75, 59.44)
    assert rows[1].point is None


def test_far_off_vertices_empty_rings_and_heights(spark):
    from cellscope.functions.geometry import parse_parts, planar_area
    texts = [(1, "Polygon", "[[[0,0,5],[10,0,5],[10,10,5],[0,0,5]]]"), (2, "Polygon", "[[]]"), (3, "MultiPolygon", "[[]]"),
             (4, "Polygon", "[[[0,0],[1e13,0],[1e13,1e13],[0,0]]]")]
    areas = spark.createDataFrame(texts, "id INT, type STRING, text STRING").select("id", parse_parts("type", "text").alias("parts"))
    assert {r.id: r.area for r in areas.select("id", planar_area("parts").alias("area")).collect()} == {1: 50, 2: 0, 3: 0, 4: 5e25}
    points = spark.createDataFrame([(8.0, 3.0), (9e12, 3e6)], "x DOUBLE, y DOUBLE")
    assert sorted((r.x, r.id) for r in points_in_polygons(points, areas, ["id"]).collect()) == [(8.0, 1), (8.0, 4), (9e12, 4)]
