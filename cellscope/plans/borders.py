"""Which areas border each other, and for how long.

Edges meet through an equi-join on small squares around their midpoints, so the
work grows with the number of edges, not with pairs of areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellscope.operators.cell_mapping import area_shapes
from cellscope.operators.spatial import polygon_edges

# Metres by which shared vertices may differ, as some areas are given in whole metres.
TOLERANCE = 1.0
SQUARE = 8.0


def _close(ax: str, ay: str, bx: str, by: str) -> Column:
    return F.hypot(F.col(ax) - F.col(bx), F.col(ay) - F.col(by)) <= TOLERANCE


def lau_neighbours(features: DataFrame) -> DataFrame:
    """Pairs of areas with a common edge: both ids, the smaller first, and the shared length of the first one's border.

    Two edges are common when their ends lie within a metre of each other, in
    either direction. Touching at a point or overlapping makes no neighbours.
    """
    edges = polygon_edges(area_shapes(features, None), ["gisco_id"]).where("ax <> bx OR ay <> by")
    # An edge that an area lists several times counts each time.
    edges = edges.groupBy("gisco_id", "ax", "ay", "bx", "by").agg(F.count("*").alias("times"))
    middle_x, middle_y = (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2
    around = lambda middle: F.explode(F.sequence(F.floor((middle - TOLERANCE) / SQUARE), F.floor((middle + TOLERANCE) / SQUARE)))
    own = edges.withColumn("column", F.floor(middle_x / SQUARE)).withColumn("row", F.floor(middle_y / SQUARE))
    other = (edges.withColumn("column", around(middle_x)).withColumn("row", around(middle_y))
             .select("column", "row", F.col("gisco_id").alias("neighbour_id"), F.col("ax").alias("cx"), F.col("ay").alias("cy"),
                     F.col("bx").alias("dx"), F.col("by").alias("dy")))
    same = (_close("ax", "ay", "cx", "cy") & _close("bx", "by", "dx", "dy")) | \
        (_close("ax", "ay", "dx", "dy") & _close("bx", "by", "cx", "cy"))
    shared = (own.join(other, ["column", "row"]).where((F.col("gisco_id") < F.col("neighbour_id")) & same)
              .select(F.col("gisco_id").alias("lau_id"), "neighbour_id", "ax", "ay", "bx", "by", "times").distinct())
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    return shared.groupBy("lau_id", "neighbour_id").agg(F.sum(length * F.col("times")).alias("border_m"))


# Plain-SQL statement of the same pairs, comparing edges through rounded midpoints.
LAU_NEIGHBOURS_SQL = """WITH parsed AS (
    SELECT gisco_id, unnest(CAST(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                                      ELSE geometry.coordinates END AS DOUBLE[][][][])) AS part
    FROM lau_features
),
rings AS (SELECT gisco_id, unnest(part) AS ring FROM parsed),
steps AS (
    SELECT gisco_id, row_number() OVER () AS edge, ring[i] AS a, ring[i + 1] AS b
    FROM rings, LATERAL (SELECT unnest(generate_series(1, len(ring) - 1)) AS i)
),
borders AS (SELECT *, (a[1] + b[1]) / 2 AS mx, (a[2] + b[2]) / 2 AS my FROM steps WHERE a <> b),
near AS (
    SELECT *, floor(mx / 4) + dx AS cx, floor(my / 4) + dy AS cy
    FROM borders, (SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy)
)
SELECT lau_id, neighbour_id, sum(length) AS border_m FROM (
    SELECT DISTINCT o.gisco_id AS lau_id, n.gisco_id AS neighbour_id, o.edge,
           sqrt((o.a[1] - o.b[1]) ** 2 + (o.a[2] - o.b[2]) ** 2) AS length
    FROM borders o JOIN near n ON floor(o.mx / 4) = n.cx AND floor(o.my / 4) = n.cy AND o.gisco_id < n.gisco_id
    WHERE greatest(list_distance(o.a, n.a), list_distance(o.b, n.b)) <= 1
       OR greatest(list_distance(o.a, n.b), list_distance(o.b, n.a)) <= 1
) GROUP BY ALL"""
