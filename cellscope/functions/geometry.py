"""Polygon geometry held as nested arrays.

An area's shape is ``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: parts, rings
of a part (exterior first, then holes), vertices of a ring, and (x, y).
GeoJSON coordinate text of a Polygon is one level shallower than that of
a MultiPolygon; wrapping a Polygon's text in one more pair of brackets
makes both parse with one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_parts(geom_type: Column | str, coordinates: Column | str) -> Column:
    """Coordinate text of a Polygon or MultiPolygon as parts of rings.

    A Polygon's rings become the single part. Text that does not parse to
    the nesting its type requires, or an unknown type, gives NULL.
    """
    geom_type = _col(geom_type)
    text = _col(coordinates)
    as_multi = F.when(geom_type == "MultiPolygon", text) \
        .when(geom_type == "Polygon", F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(as_multi, MULTIPOLYGON_TYPE, {"mode": "PERMISSIVE"})
    # A well-formed text of the wrong depth parses to NULL leaves; require
    # every vertex to have two numbers. A height may follow them.
    ok = F.forall(parsed, lambda part: F.forall(part, lambda ring: F.forall(
        ring, lambda v: (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull())))
    return F.when(ok, parsed)


def count_parts(parts: Column | str) -> Column:
    return F.size(_col(parts)).cast("bigint")


def count_rings(parts: Column | str) -> Column:
    return F.aggregate(_col(parts), F.lit(0).cast("bigint"),
                       lambda acc, part: acc + F.size(part)).cast("bigint")


def count_vertices(parts: Column | str) -> Column:
    return F.aggregate(_col(parts), F.lit(0).cast("bigint"), lambda acc, part: acc + F.aggregate(
        part, F.lit(0).cast("bigint"), lambda a2, ring: a2 + F.size(ring))).cast("bigint")


def _all_coords(parts: Column, axis: int) -> Column:
    return F.flatten(F.transform(F.flatten(parts), lambda ring: F.transform(ring, lambda v: v[axis])))


def bounds(parts: Column | str) -> dict[str, Column]:
    """min_x, min_y, max_x, max_y over every vertex."""
    parts = _col(parts)
    xs, ys = _all_coords(parts, 0), _all_coords(parts, 1)
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def ring_shoelace(ring: Column) -> Column:
    """Absolute planar area of one ring by the shoelace formula."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(ring, 1, n), F.slice(ring, 2, n))
    twice = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (
        p["0"][0] * p["1"][1] - p["1"][0] * p["0"][1]))
    return F.abs(twice) / F.lit(2.0)


def planar_area(parts: Column | str) -> Column:
    """Per part, the exterior area minus its holes, summed over parts."""
    parts = _col(parts)

    def part_area(part):
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, ring: acc + ring_shoelace(ring))
        return F.coalesce(ring_shoelace(F.get(part, F.lit(0))), F.lit(0.0)) - holes

    return F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part_area(part))


def rings_closed(parts: Column | str) -> Column:
    """Every ring ends on the vertex it starts with."""
    return F.forall(_col(parts), lambda part: F.forall(
        part, lambda ring: F.coalesce(F.try_element_at(ring, F.lit(1)) == F.try_element_at(ring, F.lit(-1)),
                                      F.lit(False))))


def rings_long_enough(parts: Column | str, minimum: int = 4) -> Column:
    """Every ring has at least ``minimum`` vertex entries (a closed triangle)."""
    return F.forall(_col(parts), lambda part: F.forall(part, lambda ring: F.size(ring) >= minimum))
