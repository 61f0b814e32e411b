"""Nearest sites and the population grid against brute force over made-up points, and the law of equal totals."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cellscope import runs
from cellscope.operators import nearest as nearest_module
from cellscope.operators.nearest import nearest_sites
from cellscope.plans import grid

NOON = dt.datetime(2024, 10, 1, 12)
POINT = "x double, y double"


def nearest(point, sites):
    return min(sites, key=lambda s: (math.dist(point, s), s))


def test_nearest_sites_equal_brute_force(spark):
    draw = random.Random(5)
    near = lambda: (float(draw.randint(-90, 90) * 100), float(draw.randint(-90, 90) * 100))
    sites = [near() for _ in range(60)] + [(250_000.0, -80_000.0)]
    points = [near() for _ in range(300)] + [(3_000_000.0, 1.0), (-70_000.0, 66_000.0), (200_000.0, 0.0), sites[0]]
    want = {p: nearest(p, sites) for p in points}
    table = spark.createDataFrame([*points, *points[:9], (None, 1.0)], POINT)
    for tile in (300.0, 4_000.0):
        rows = nearest_sites(table, spark.createDataFrame([*sites, *sites, (1.0, None)], POINT), tile).collect()
        assert len(rows) == len(want) and {(r["x"], r["y"]): (r["site_x"], r["site_y"]) for r in rows} == want


def test_comparing_sites_makes_no_row_per_pair(spark):
    points = spark.createDataFrame([(float(i), 0.0) for i in range(30)], POINT)
    sites = spark.createDataFrame([(float(i), 5.0) for i in range(40)], "site_x double, site_y double")
    near = nearest_module._nearest_offered(points, sites, 4_000.0)
    assert near.count() == 30 and "SortAggregate" not in near._jdf.queryExecution().toString()


def test_nothing_is_nearest_without_sites(spark):
    none = spark.createDataFrame([], POINT)
    assert nearest_sites(spark.createDataFrame([(1.0, 2.0)], POINT), none).isEmpty()
    assert nearest_sites(none, spark.createDataFrame([(1.0, 2.0)], POINT)).isEmpty()


def test_grid_equals_brute_force(spark):
    # A square of 12 km with a hole of 3 km, whose west edge runs through the centres of squares.
    outer = [[500.0, 0.0], [12_000.0, 0.0], [12_000.0, 12_000.0], [500.0, 12_000.0], [500.0, 0.0]]
    hole = [[4_000.0, 4_000.0], [7_000.0, 4_000.0], [7_000.0, 7_000.0], [4_000.0, 7_000.0], [4_000.0, 4_000.0]]
    shapes = spark.createDataFrame([("EE_1", [[outer, hole]])], "gisco_id string, parts array<array<array<array<double>>>>")
    inside = [(x + 500.0, y + 500.0) for x in range(1000, 12_000, 1000) for y in range(0, 12_000, 1000)
              if not (4_000 <= x < 7_000 and 4_000 <= y < 7_000)]
    assert sorted(map(tuple, grid.squares_in_areas(shapes).collect())) == sorted(inside)

    # The last three cells are so close together that the middle one serves no square.
    cells = {"a": (2_100.0, 2_300.0), "b": (9_000.0, 3_100.0), "c": (2_100.0, 2_300.0), "idle": (6_000.0, 11_000.0),
             "w": (9_540.0, 9_500.0), "m": (9_550.0, 9_500.0), "e": (9_560.0, 9_500.0)}
    seen = [("u1", "a"), ("u2", "c"), ("u3", "b"), ("u4", "m"), ("u5", "e"), ("u6", "w"), ("u7", "m")]
    rows = [(user, cell, NOON + dt.timedelta(minutes=i)) for i, (user, cell) in enumerate(seen)]
    rows += [("u8", "a", NOON - dt.timedelta(hours=2, minutes=1)), ("u1", "b", NOON + dt.timedelta(minutes=50))]
    events = spark.createDataFrame(rows, "user_id string, cell_id string, timestamp timestamp_ntz").withColumn(
        "date", F.to_date("timestamp"))
    got = grid.population_grid(
        events, spark.createDataFrame([(c, "EE_1") for c in cells], "cell_id string, lau_id string"),
        spark.createDataFrame([(c, *p) for c, p in cells.items()], "cell_id string, x double, y double"), shapes, NOON).collect()

    ground = {}
    for square in inside:
        ground.setdefault(nearest(square, cells.values()), []).append(square)
    assert cells["m"] not in ground
    want = {}
    for _, cell in seen:
        squares = ground.get(cells[cell]) or [nearest(cells[cell], inside)]
        for x, y in squares:
            want[x - 500, y - 500] = want.get((x - 500, y - 500), 0) + 1 / len(squares)
    assert {(r["x"], r["y"]): r["users"] for r in got} == pytest.approx(want)


def test_grid_adds_up_to_the_population(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    squares = runs.population_grid(spark, root).collect()
    present = runs.present_population(spark, root).where(F.col("time") == F.lit(str(NOON)).cast("timestamp_ntz"))
    assert len({(r["x"], r["y"]) for r in squares}) == len(squares) > 0
    assert all(r["x"] % 1000 == r["y"] % 1000 == 0 and r["users"] > 0 for r in squares)
    assert sum(r["users"] for r in squares) == pytest.approx(present.agg(F.sum("user_count")).first()[0])
