"""Property tests: the spatial join against a brute-force ray cast, and compression laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellscope.operators.compress import compress_events
from cellscope.operators.spatial import points_in_polygons

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def ring_of(x0, y0, x1, y1):
    return [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)], [float(x0), float(y1)],
            [float(x0), float(y0)]]


@st.composite
def areas_and_points(draw):
    areas = []
    for i in range(draw(st.integers(1, 4))):
        parts = []
        for _ in range(draw(st.integers(1, 2))):
            x0, y0 = draw(st.integers(0, 30)), draw(st.integers(0, 30))
            w, h = draw(st.integers(2, 20)), draw(st.integers(2, 20))
            rings = [ring_of(x0, y0, x0 + w, y0 + h)]
            if w > 4 and h > 4 and draw(st.booleans()):
                rings.append(ring_of(x0 + 1, y0 + 1, x0 + w - 2, y0 + h - 2))
            parts.append(rings)
        areas.append((f"A{i}", parts))
    # Integer points land on edges and vertices often; halves land strictly inside or outside.
    points = draw(st.lists(st.tuples(st.integers(-2, 104).map(lambda v: v / 2), st.integers(-2, 104).map(lambda v: v / 2)),
                           min_size=1, max_size=25))
    return areas, points


def brute_force(areas, points):
    """Strict containment by a direct even-odd ray cast over every ring of every part."""
    found = set()
    for name, parts in areas:
        for px, py in set(points):
            for part in parts:
                crossings, on_edge = 0, False
                for ring in part:
                    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
                        c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
                        if c == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                            on_edge = True
                        if (ay > py) != (by > py) and (c > 0) == (by > ay):
                            crossings += 1
                if crossings % 2 == 1 and not on_edge:
                    found.add((px, py, name))
    return found


@SETTINGS
@given(areas_and_points(), st.sampled_from([(1.0, 0.5), (4.0, 3.0), (50.0, 7.0)]))
def test_spatial_join_matches_brute_force(spark, case, grid):
    areas, points = case
    area_df = spark.createDataFrame(areas, "id STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    point_df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x DOUBLE, y DOUBLE")
    got = {(r.x, r.y, r.id) for r in points_in_polygons(point_df, area_df, ["id"], tile_size=grid[0],
                                                        band_height=grid[1]).collect()}
    assert got == brute_force(areas, points)


@st.composite
def raw_events(draw):
    base = dt.datetime(2024, 10, 1)
    row = st.tuples(st.sampled_from([b"\x01", b"\x02", b"", None]), st.sampled_from(["c1", "c2", None]),
                    st.one_of(st.none(), st.integers(0, 3 * 24 * 60).map(lambda m: base + dt.timedelta(minutes=m))))
    return draw(st.lists(row, min_size=0, max_size=40))


@SETTINGS
@given(raw_events())
def test_compression_laws(spark, rows):
    raw = spark.createDataFrame(rows, "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ")
    out = [tuple(r) for r in compress_events(raw).collect()]

    def key(user, cell, ts):
        return (user, cell, None if ts is None else (ts.date(), ts.hour))

    groups = {}
    for user, cell, ts in rows:
        groups.setdefault(key(user, cell, ts), []).append(ts)
    assert len(out) == 2 * len(groups)
    for user, cell, ts in out:
        assert ts in groups[key(user, cell, ts)]
    again = [tuple(r) for r in compress_events(compress_events(raw)).collect()]

    def norm(rows_):
        return sorted(rows_, key=lambda r: tuple((v is None, str(v)) for v in r))

    assert norm(again) == norm(out)
