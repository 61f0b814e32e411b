"""Flips between cells against a walk through each user's runs; plan periods and borders on hand-built rows."""

import datetime as dt
import random
from itertools import groupby

import pytest

from cellscope.plans import borders

START = dt.datetime(2024, 10, 1, 23, 30)
EVENTS = "user_id STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, date DATE"


def without_flips(rows, gap):
    kept = []
    for _, own in groupby(sorted(set(rows), key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[1])]
        last = None
        for i, run in enumerate(runs):
            after = runs[i + 1][0] if i + 1 < len(runs) else None
            if last and after and last[1] == after[1] != run[0][1] and after[2] - last[2] <= gap:
                continue
            kept += run
            last = run[-1]
    return sorted(kept)


def test_borders_of_squares(spark):
    """Made-up areas: a square with a town in its hole, a square beside it given in whole metres, one touching at a corner."""
    square = lambda x, y, size: [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    areas = {"EE_1": [square(0.4, 0.4, 100), square(30, 30, 20)[::-1]], "EE_2": [square(30, 30, 20)], "LV_1": [square(100, 0, 100)],
             "EE_4": [square(100.4, 100.4, 10)], "EE_5": [square(20, 20, 60)]}
    rows = [(name, name[:2], name, None, None, ("Polygon", str(rings))) for name, rings in areas.items()]
    features = spark.createDataFrame(rows, "gisco_id string, cntr_code string, lau_name string, pop_2021 long, area_km2 double, "
                                           "geometry struct<type: string, coordinates: string>")
    got = {(r["lau_id"], r["neighbour_id"]): r["border_m"] for r in borders.lau_neighbours(features).collect()}
    assert got == {("EE_1", "EE_2"): pytest.approx(80), ("EE_1", "LV_1"): pytest.approx(100)}
