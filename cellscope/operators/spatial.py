"""Distributed point-in-polygon join.

Spark has no spatial index, and a bare containment condition would make
a nested-loop join. The join is instead built from equi-joins:

1. Every polygon part is cut into its ring edges. Each part's bounding
   box is spread over a square grid of ``tile_size`` metres, and each point
   takes the one tile it lies in. An equi-join on the tile and a box test
   give candidate (point, part) pairs. Only ids and boxes are
   tiled, never the rings, so a long coastline is not copied per tile.
2. Each edge is assigned to the horizontal bands of ``band_height``
   metres that its y-range overlaps. A candidate pair joins the edges of
   its part in the point's band: exactly the edges a horizontal ray from
   the point can cross.
3. With ``c = (bx-ax)(y-ay) - (by-ay)(x-ax)`` an edge a->b is crossed by
   the ray to +x when ``(ay > y) != (by > y)`` and ``(c > 0) == (by > ay)``;
   the point lies on it when ``c == 0`` inside the edge's box. A point is
   inside a part when the crossings of all its rings are odd (the even-odd
   rule, so holes need no special case) and it is on no edge.

Containment is strict: points on an edge or vertex, on a border shared by
two areas, or in a hole match nothing; overlapping areas both match. The
result does not depend on the tile size or band height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_TILE_SIZE = 20_000.0
DEFAULT_BAND_HEIGHT = 500.0

# Tiles and bands are numbered up to these limits on both sides of the origin,
# which cover the projected globe at the default sizes. What lies beyond counts
# for the last one, so a far-off vertex adds a bounded number of rows.
TILE_LIMIT = 1024
BAND_LIMIT = 40_000


def _step(value, size: float, limit: int):
    """Number of the tile or band that holds a coordinate."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(value / size))).cast("int")


def _closed(ring):
    first = F.try_element_at(ring, F.lit(1))
    last = F.try_element_at(ring, F.lit(-1))
    return F.when((F.size(ring) > 0) & (first != last), F.concat(ring, F.array(first))).otherwise(ring)


def polygon_edges(areas: DataFrame, keys: list[str], parts_col: str = "parts") -> DataFrame:
    """One row per ring edge: keys, part_no, ax, ay, bx, by.

    Open rings are closed first. Degenerate rings contribute no edges.
    """
    parts = areas.select(*keys, F.posexplode(parts_col).alias("part_no", "_rings"))
    rings = parts.select(*keys, "part_no", F.explode("_rings").alias("_ring")) \
        .select(*keys, "part_no", _closed(F.col("_ring")).alias("_ring"))
    n = F.greatest(F.size("_ring") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("_ring", 1, n), F.slice("_ring", 2, n))
    edges = rings.select(*keys, "part_no", F.explode(pairs).alias("_e"))
    return edges.select(
        *keys, "part_no",
        F.col("_e")["0"][0].alias("ax"), F.col("_e")["0"][1].alias("ay"),
        F.col("_e")["1"][0].alias("bx"), F.col("_e")["1"][1].alias("by"),
    )


def points_in_polygons(points: DataFrame, areas: DataFrame, keys: list[str], parts_col: str = "parts",
                       x: str = "x", y: str = "y", tile_size: float = DEFAULT_TILE_SIZE,
                       band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Distinct (x, y, *keys) where the point lies strictly inside the area.

    ``points`` needs the coordinate columns; NULL coordinates match
    nothing. ``areas`` needs the key columns and the parsed parts.
    """
    t = float(tile_size)
    h = float(band_height)
    edges = polygon_edges(areas, keys, parts_col)

    boxes = edges.groupBy(*keys, "part_no").agg(
        F.min(F.least("ax", "bx")).alias("min_x"), F.max(F.greatest("ax", "bx")).alias("max_x"),
        F.min(F.least("ay", "by")).alias("min_y"), F.max(F.greatest("ay", "by")).alias("max_y"))
    steps = lambda low, high: F.explode(F.sequence(_step(F.col(low), t, TILE_LIMIT), _step(F.col(high), t, TILE_LIMIT)))
    tiles = boxes.withColumn("tx", steps("min_x", "max_x")).withColumn("ty", steps("min_y", "max_y"))

    pts = points.select(F.col(x).alias("_px"), F.col(y).alias("_py")) \
        .where(F.col("_px").isNotNull() & F.col("_py").isNotNull()
               & ~F.isnan("_px") & ~F.isnan("_py")).distinct()
    pts = pts.select("_px", "_py", _step(F.col("_py"), h, BAND_LIMIT).alias("band"),
                     _step(F.col("_px"), t, TILE_LIMIT).alias("tx"), _step(F.col("_py"), t, TILE_LIMIT).alias("ty"))

    candidates = pts.join(tiles, ["tx", "ty"]).where(
        F.col("_px").between(F.col("min_x"), F.col("max_x"))
        & F.col("_py").between(F.col("min_y"), F.col("max_y"))
    ).select("_px", "_py", "band", *keys, "part_no")

    banded = edges.select(
        "*", F.explode(F.sequence(_step(F.least("ay", "by"), h, BAND_LIMIT),
                                  _step(F.greatest("ay", "by"), h, BAND_LIMIT))).alias("band"))

    px, py = F.col("_px"), F.col("_py")
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    crosses = ((ay > py) != (by > py)) & ((c > 0) == (by > ay))
    on_edge = (c == 0) & px.between(F.least(ax, bx), F.greatest(ax, bx)) \
        & py.between(F.least(ay, by), F.greatest(ay, by))

    # Hash by (point, area) once: the per-part crossing count and the final
    # per-area de-duplication then both run without a further shuffle.
    tested = candidates.join(banded, [*keys, "part_no", "band"]) \
        .repartition("_px", "_py", *keys) \
        .groupBy("_px", "_py", *keys, "part_no").agg(
            F.sum(crosses.cast("int")).alias("_crossings"), F.max(on_edge).alias("_on_edge"))
    inside = tested.where((F.col("_crossings") % 2 == 1) & ~F.col("_on_edge"))
    return inside.select(F.col("_px").alias(x), F.col("_py").alias(y), *keys).distinct()
