"""Trips and merged regions against plain walks over made-up rows, and the laws they promise."""

import datetime as dt
import math
import random
from itertools import groupby

import pytest

from cellscope import runs
from cellscope.plans import presence

START = dt.datetime(2024, 10, 1, 20)
PLACES = {"a": (0.0, 0.0), "b": (3000.0, 4000.0), "c": (3000.0, 4000.0), "d": (9000.0, 0.0)}
AREAS = {(0.0, 0.0): "EE_1", (3000.0, 4000.0): "EE_2"}


def trips(rows):
    out = []
    for user, own in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        piece = []
        for row in [*own, None]:
            if piece and (row is None or row[2] - piece[-1][2] > dt.timedelta(hours=1)):
                path = [PLACES[r[1]] for r in piece]
                if len(set(path)) > 1:
                    out.append((user, piece[0][2], piece[-1][2], AREAS.get(path[0]), AREAS.get(path[-1]),
                                sum(map(math.dist, path, path[1:]))))
                piece = []
            if row:
                piece.append(row)
    return out


def merged(counts, pairs, least):
    """The rule as it is stated, searching all regions for every merge."""
    regions = [{name} for name in counts]
    size = lambda region: (sum(counts[a] for a in region), min(region))
    while len(regions) > 1 and size(min(regions, key=size))[0] < least:
        small = min(regions, key=size)
        others = [r for r in regions if r is not small]
        beside = [r for r in others if any((a, b) in pairs or (b, a) in pairs for a in small for b in r)]
        other = min(beside or others, key=size)
        regions = [r for r in others if r is not other] + [small | other]
    return sorted((min(r), sorted(r), size(r)[0]) for r in regions if size(r)[0] >= least)


def test_merged_regions_equal_the_stated_rule():
    draw = random.Random(1)
    for _ in range(200):
        names = [f"EE_{i}" for i in range(draw.randint(1, 14))]
        counts = {name: draw.choice([0, 0, 1, 3, 5, 9, 10, 30]) for name in names}
        pairs = {(a, b) for a in names for b in names if a < b and draw.random() < 0.2}
        around = {n: {b if a == n else a for a, b in pairs if n in (a, b)} for n in names}
        assert sorted(presence.merge_small_regions(counts, around, 10)) == merged(counts, pairs, 10)


def test_published_regions_keep_every_area_and_total(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    population = {}
    for r in runs.present_population(spark, root).collect():
        population.setdefault(r["time"], {})[r["lau_id"]] = r["user_count"]
    regions = {}
    for r in runs.safe_population_regions(spark, root).collect():
        assert r["user_count"] >= 10 and r["region_id"] == r["lau_ids"][0]
        regions.setdefault(r["time"], []).append(r)
    assert regions
    for time, rows in regions.items():
        assert sorted(a for r in rows for a in r["lau_ids"]) == sorted(population[time])
        assert sum(r["user_count"] for r in rows) == sum(population[time].values())


def test_events_are_moved_once_before_they_are_compared(spark):
    events = spark.createDataFrame([("a", "x", dt.datetime(2024, 10, 1, 7), dt.date(2024, 10, 1))],
                                   "user_id string, cell_id string, timestamp timestamp_ntz, date date")
    lookup = spark.createDataFrame([("x", "EE_1")], "cell_id string, lau_id string")
    plan = presence.users_at_full_hours(events, lookup, ["2024-10-01"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 2
