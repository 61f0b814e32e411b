"""Home and work areas, commuting flows and dwell times on hand-built sightings (made up for the test)."""

import datetime as dt

import pytest

from cellscope.plans import mobility

LOOKUP = [("c1", "EE_1", "one"), ("c2", "EE_2", "two"), ("c3", "EE_3", "three"), ("c3", "EE_4", "four")]


def ev(user, cell, day, hour, minute=0):
    ts = dt.datetime(2024, 9, 28 + day, hour, minute) if day <= 2 else dt.datetime(2024, 10, day - 2, hour, minute)
    return (user, cell, ts, ts.date())


EVENTS = [
    # u1 sleeps in EE_1 on two dates and in EE_2 on one; works in EE_2.
    ev("u1", "c1", 1, 23), ev("u1", "c1", 2, 2), ev("u1", "c1", 2, 3), ev("u1", "c2", 3, 22),
    ev("u1", "c2", 1, 9), ev("u1", "c2", 2, 10), ev("u1", "c1", 2, 12),
    # u2: a tie at night between EE_2 and EE_1 goes to EE_1; no day sightings.
    ev("u2", "c2", 1, 1), ev("u2", "c1", 2, 1),
    # u3 at a cell inside two overlapping areas, at night and by day.
    ev("u3", "c3", 1, 21), ev("u3", "c3", 1, 8),
    # Rows without user or time, and an unknown cell.
    (None, "c1", dt.datetime(2024, 9, 29, 1), dt.date(2024, 9, 29)), ("u4", "c1", None, None),
    ("u5", "c9", dt.datetime(2024, 9, 29, 1), dt.date(2024, 9, 29)),
]


@pytest.fixture(scope="module")
def frames(spark):
    full = spark.createDataFrame(EVENTS, "user_id STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, date DATE")
    lookup = spark.createDataFrame(LOOKUP, "cell_id STRING, lau_id STRING, lau_name STRING")
    return full, lookup


def test_home_area(frames):
    rows = {r.user_id: (r.lau_id, r.nights) for r in mobility.home_area_per_user(*frames).collect()}
    assert rows == {"u1": ("EE_1", 2), "u2": ("EE_1", 1), "u3": ("EE_3", 1)}


def test_commuting_flows(frames):
    rows = {(r.home_lau_id, r.work_lau_id): r.user_count for r in mobility.commuting_flows(*frames).collect()}
    assert rows == {("EE_1", "EE_2"): 1, ("EE_3", "EE_3"): 1}


def test_dwell_time(frames):
    rows = {(r.user_id, r.lau_id, r.date): r.dwell_minutes
            for r in mobility.dwell_time_per_user_per_area(*frames).collect()}
    assert rows[("u1", "EE_1", dt.date(2024, 9, 30))] == pytest.approx(600.0)
    assert rows[("u3", "EE_4", dt.date(2024, 9, 29))] == pytest.approx(780.0)
    assert rows[("u1", "EE_2", dt.date(2024, 9, 29))] == 0.0
    assert all(k[0] is not None for k in rows)
