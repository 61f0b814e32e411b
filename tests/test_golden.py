"""A small hand-built warehouse with known answers for every query.

Areas are boxes in EPSG:3035 kilometres; cells are WGS84 positions chosen
to fall inside, outside, in a hole and on an island. All rows are made up
for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cellscope.operators.cell_mapping import cell_area_lookup, map_cells_to_lau
from cellscope.operators.compress import compress_events
from cellscope.operators.normalize import normalize_events
from cellscope.plans import activity, areas

DAY = dt.date(2024, 10, 1)


def box(x0, y0, x1, y1):
    k = 1000.0
    return [[x0 * k, y0 * k], [x1 * k, y0 * k], [x1 * k, y1 * k], [x0 * k, y1 * k], [x0 * k, y0 * k]]


FEATURES = [
    ("EE_A", "EE", "Area A", "Polygon", [box(5140, 4100, 5190, 4140), box(5165, 4110, 5180, 4125)]),
    ("EE_B", "EE", "Area B", "MultiPolygon", [[box(5280, 4020, 5310, 4050)], [box(5040, 3960, 5065, 3985)]]),
    ("EE_C", "EE", "Area C", "Polygon", [box(5200, 4000, 5220, 4020)]),
    ("LV_D", "LV", "Area D", "Polygon", [box(5160, 3830, 5190, 3860)]),
]

CELLS = [("c1", 24.75, 59.44), ("c2", 24.80, 59.42), ("c3", 26.72, 58.38), ("c4", 22.48, 58.25),
         ("c5", 24.11, 56.95), ("c6", 25.00, 59.35)]

EVENTS = [
    ("0a", "c1", "06:59:59"), ("0a", "c1", "07:00:00"), ("0a", "c1", "07:10:00"), ("0a", "c1", "07:50:00"),
    ("0a", "c2", "07:30:00"), ("0a", "c3", "19:59:59"), ("0b", "c3", "20:00:00"), ("0b", "c3", "20:00:00"),
    ("0b", "c4", "23:59:59"), ("0c", "c1", "07:15:00"), ("0c", "c5", "12:00:00"), ("ff", "c6", "12:05:00"),
    ("ff", "c9", "12:10:00"),
]


@pytest.fixture(scope="module")
def world(spark):
    features = spark.createDataFrame(
        [(g, c, n, None, None, (t, json.dumps(coords))) for g, c, n, t, coords in FEATURES],
        "gisco_id STRING, cntr_code STRING, lau_name STRING, pop_2021 BIGINT, area_km2 DOUBLE, "
        "geometry STRUCT<type: STRING, coordinates: STRING>")
    cells = spark.createDataFrame(
        [(c, lat, lon, dt.datetime(2024, 12, 31)) for c, lon, lat in CELLS],
        "cell_id STRING, latitude DOUBLE, longitude DOUBLE, valid_date_end TIMESTAMP_NTZ")
    raw = spark.createDataFrame(
        [(bytes.fromhex(u), c, dt.datetime.combine(DAY, dt.time.fromisoformat(t))) for u, c, t in EVENTS],
        "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ")
    mapping = map_cells_to_lau(cells, features, "EE")
    lookup = cell_area_lookup(mapping)
    comp = normalize_events(compress_events(raw))
    full = normalize_events(raw)
    lau = features.where("cntr_code = 'EE'").select(F.col("gisco_id").alias("lau_id"), "lau_name")
    return {"mapping": mapping, "lookup": lookup, "comp": comp, "full": full, "lau": lau}


def by_hour(rows, col):
    return {r.hour.hour: r[col] for r in rows}


def test_cell_mapping(world):
    got = {r.cell_id: r.lau_id for r in world["mapping"].collect()}
    assert got == {"c1": "EE_A", "c2": "EE_A", "c3": "EE_B", "c4": "EE_B", "c5": None, "c6": None}


def test_compression_gives_two_rows_per_group(world):
    assert world["comp"].count() == 20


def test_events_per_hour(world):
    rows = activity.events_per_hour(world["comp"]).collect()
    assert by_hour(rows, "event_count") == {6: 2, 7: 6, 12: 6, 19: 2, 20: 2, 23: 2}
    assert [r.hour for r in rows] == sorted(r.hour for r in rows)


def test_unique_users_per_hour(world):
    rows = activity.unique_users_per_hour(world["comp"]).collect()
    assert by_hour(rows, "unique_user_count") == {6: 1, 7: 2, 12: 2, 19: 1, 20: 1, 23: 1}


def test_cells_per_user(world):
    comp = {r.user_id: r.unique_cell_count for r in activity.cell_count_per_user_per_day(world["comp"]).collect()}
    full = {r.user_id: r.unique_locations
            for r in activity.unique_locations_per_user_per_day(world["full"]).collect()}
    assert comp == full == {"0a": 3, "0b": 2, "0c": 2, "ff": 2}


def test_users_per_area(world):
    expected = {"EE_A": 2, "EE_B": 2}
    comp_by_day = {r.lau_id: r.user_count for r in areas.users_per_lau_per_day(world["comp"], world["lookup"]).collect()}
    comp_on_day = {r.lau_id: r.user_count
          for r in areas.unique_users_per_lau_on_day(world["comp"], world["lookup"], DAY).collect()}
    full_by_day = {r.lau_id: r.user_count
          for r in areas.unique_users_per_lau_per_day(world["full"], world["lookup"]).collect()}
    assert comp_by_day == comp_on_day == full_by_day == expected


def test_events_per_hour_on_day(world):
    rows = activity.events_per_hour_on_day(world["full"], DAY).collect()
    assert by_hour(rows, "event_count") == {6: 1, 7: 5, 12: 3, 19: 1, 20: 2, 23: 1}


def test_user_location_distribution(world):
    rows = activity.user_location_distribution(world["full"]).collect()
    assert [(r.unique_locations, r.user_count) for r in rows] == [(2, 3), (3, 1)]


def test_day_night(world):
    rows = areas.users_per_lau_day_night(world["full"], world["lookup"], world["lau"], DAY).collect()
    assert {r.lau_id: (r.day_users, r.night_users) for r in rows} == {
        "EE_A": (2, 1), "EE_B": (1, 1), "EE_C": (0, 0)}


def test_population_map_keeps_areas_with_users(spark, world):
    lau = world["lau"].select("lau_id", F.lit("EE").alias("country_code"), "lau_name",
                              F.array().cast("array<array<array<array<double>>>>").alias("geometry"))
    counts = areas.unique_users_per_lau_on_day(world["comp"], world["lookup"], DAY)
    rows = areas.lau_population_map(lau, counts).collect()
    assert {r.lau_id: r.user_count for r in rows} == {"EE_A": 2, "EE_B": 2}
