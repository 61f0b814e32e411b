"""Readers: GeoJSON files, day-folder trees with stray files, exact-text cell ids."""

import datetime as dt
import json
import os

from cellscope.plans.areas import users_per_lau_per_day
from cellscope.sources.boundaries import parse_features, read_features
from cellscope.sources.events import read_day, read_events

# Boundary features made up for the test; names carry non-ASCII letters.
FEATURES = [
    {"type": "Feature", "properties": {"GISCO_ID": "EE_0001", "CNTR_CODE": "EE", "LAU_NAME": "Õismäe vald",
                                       "POP_2021": 1200, "AREA_KM2": 12.5},
     "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]]}},
    {"type": "Feature", "properties": {"GISCO_ID": "LV_0002", "CNTR_CODE": "LV", "LAU_NAME": "Šķēde"},
     "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]],
                                                          [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
]


def test_geojson_collection_and_lines(spark, scratch):
    collection = os.path.join(scratch, "lau.geojson")
    with open(collection, "w", encoding="utf-8") as handle:
        json.dump({"type": "FeatureCollection", "features": FEATURES}, handle, ensure_ascii=False)
    lines = os.path.join(scratch, "lau.geojsonl")
    with open(lines, "w", encoding="utf-8") as handle:
        for feature in FEATURES:
            handle.write(json.dumps(feature, ensure_ascii=False) + "\n")
    for path in (collection, lines):
        rows = {r.gisco_id: r for r in parse_features(read_features(spark, path)).collect()}
        assert rows["EE_0001"].lau_name == "Õismäe vald"
        assert rows["EE_0001"].pop_2021 == 1200 and rows["EE_0001"].area_km2 == 12.5
        assert (rows["EE_0001"].n_parts, rows["EE_0001"].n_vertices) == (1, 5)
        assert (rows["LV_0002"].n_parts, rows["LV_0002"].n_rings, rows["LV_0002"].n_vertices) == (2, 2, 8)
        assert rows["LV_0002"].lau_name == "Šķēde"


def test_stray_files_in_day_folders_are_ignored(spark, scratch):
    rows = [(b"\x01", "1", dt.datetime(2024, 10, 1, 8), 2024, 10, 1),
            (b"\x02", "2", dt.datetime(2024, 9, 30, 23), 2024, 10, 1),
            (b"\x03", "3", dt.datetime(2024, 10, 1, 9), 2024, 10, 2)]
    df = spark.createDataFrame(rows, "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ, "
                                     "year INT, month INT, day INT")
    root = os.path.join(scratch, "events")
    df.write.partitionBy("year", "month", "day").parquet(root)
    with open(os.path.join(root, "year=2024", "month=10", "day=1", "notes.csv"), "w") as handle:
        handle.write("not,parquet\n")
    day = read_day(read_events(spark, root), "2024-10-01").collect()
    assert sorted(r.cell_id for r in day) == ["1", "2"]


def test_cell_ids_join_as_exact_text(spark):
    events = spark.createDataFrame([("u1", "7", dt.datetime(2024, 10, 1, 8), dt.date(2024, 10, 1)),
                                    ("u2", "007", dt.datetime(2024, 10, 1, 8), dt.date(2024, 10, 1)),
                                    ("u3", "7 ", dt.datetime(2024, 10, 1, 8), dt.date(2024, 10, 1))],
                                   "user_id STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, date DATE")
    lookup = spark.createDataFrame([("007", "EE_1", "one")], "cell_id STRING, lau_id STRING, lau_name STRING")
    rows = users_per_lau_per_day(events, lookup).collect()
    assert [(r.lau_id, r.user_count) for r in rows] == [("EE_1", 1)]


def test_day_folder_with_both_feeds(spark, scratch):
    day = os.path.join(scratch, "year=2024", "month=10", "day=1")
    spark.createDataFrame([(b"\x0a\xff", "248", dt.datetime(2024, 10, 1, 7))],
                          "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ").write.parquet(f"{day}/a")
    spark.createDataFrame([("0AFF", 248, "2024-10-01T07:00:00.500"), ("0aff", None, "01.10.2024 07:00:00")],
                          "user_id STRING, cell_id BIGINT, timestamp STRING").write.parquet(f"{day}/b")
    with open(os.path.join(day, "README.txt"), "w") as handle:
        handle.write("stray file\n")
    from cellscope.sources.events import read_day_folder

    rows = [(r.user_id, r.cell_id, r.timestamp) for r in read_day_folder(spark, day).collect()]
    assert len(rows) == 3
    assert set(rows) == {("0AFF", "248", dt.datetime(2024, 10, 1, 7, 0, 0, 500000)), ("0aff", None, None),
                         ("0aff", "248", dt.datetime(2024, 10, 1, 7))}


def test_cell_folder_with_two_vendors(spark, scratch):
    folder = os.path.join(scratch, "cells")
    spark.createDataFrame([("c1", 59.4, 24.7, dt.datetime(2024, 12, 31), "4G")],
                          "cell_id STRING, latitude DOUBLE, longitude DOUBLE, valid_date_end TIMESTAMP_NTZ, "
                          "technology STRING").write.parquet(f"{folder}/main")
    spark.createDataFrame([("c2", 24.8, 59.5, "n78", dt.date(2025, 6, 30))],
                          "cell_id STRING, longitude DOUBLE, latitude DOUBLE, band STRING, valid_date_end DATE") \
        .write.parquet(f"{folder}/nr")
    from cellscope.sources.cells import read_cell_folder

    rows = {r.cell_id: r for r in read_cell_folder(spark, folder).collect()}
    assert (rows["c2"].longitude, rows["c2"].latitude, rows["c2"].band) == (24.8, 59.5, "n78")
    assert rows["c2"].valid_date_end == dt.datetime(2025, 6, 30)
    assert rows["c1"].technology == "4G" and rows["c1"].band is None


def test_mixed_tree_gives_the_same_full_events(spark, data_dir, scratch):
    from collections import Counter

    from cellscope.layout import RawFeeds
    from cellscope.plans import inputs

    flat = RawFeeds.under(f"{data_dir}/odd")
    tree = os.path.join(scratch, "events")
    spark.read.parquet(flat.events).write.partitionBy("year", "month", "day").parquet(tree)
    spark.read.parquet(flat.events_text).write.parquet(os.path.join(tree, "year=2024", "month=10", "day=1", "text"))
    mixed = RawFeeds.tree(tree, flat.cell_files, flat.boundaries)
    expected = Counter(tuple(r) for r in inputs.full_day(spark, flat).collect())
    assert Counter(tuple(r) for r in inputs.full_day(spark, mixed).collect()) == expected


def test_validate_cell_plan_flags(spark):
    from cellscope.plans.geography import validate_cell_plan

    # Cell rows made up for the test, one per problem.
    rows = [("ok", 59.0, 24.0, dt.datetime(2024, 12, 31)), ("nolat", None, 24.0, None),
            ("far", 95.0, 24.0, None), ("zero", 0.0, 0.0, None), ("old", 59.0, 24.0, dt.datetime(2024, 8, 31)),
            ("pad ", 59.0, 24.0, None), ("tab\t", 59.0, 24.0, None), ("twice", 59.0, 24.0, None),
            ("twice", 59.1, 24.1, None)]
    cells = spark.createDataFrame(rows, "cell_id STRING, latitude DOUBLE, longitude DOUBLE, "
                                        "valid_date_end TIMESTAMP_NTZ")
    got = {r.cell_id: (r.no_position, r.out_of_range, r.zero_position, r.expired, r.padded_id, r.id_repeated)
           for r in validate_cell_plan(cells, "2024-10-01").collect()}
    assert got == {
        "ok": (False, False, False, False, False, False),
        "nolat": (True, False, False, False, False, False),
        "far": (False, True, False, False, False, False),
        "zero": (False, False, True, False, False, False),
        "old": (False, False, False, True, False, False),
        "pad ": (False, False, False, False, True, False),
        "tab\t": (False, False, False, False, True, False),
        "twice": (False, False, False, False, False, True),
    }
