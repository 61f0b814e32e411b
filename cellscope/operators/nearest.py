"""Distributed nearest-neighbour join of points in a plane.

Every site is offered to its own tile and the eight around it, and a point
compares itself with the sites offered to its tile. All sites closer than one
tile width are among them, so a nearest site within that distance is final.
Only points without one go on to tiles four times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cellscope.operators.sizing import materialize

FIRST_TILE = 4_000.0
TILE_GROWTH = 4
# No two points of the projected globe are further apart, in metres.
FARTHEST = 40_000_000.0


def _tile(coordinate: str, size: float):
    return F.floor(F.col(coordinate) / size)


def _nearest_offered(points: DataFrame, sites: DataFrame, size: float) -> DataFrame:
    """Each point with the nearest site of the nine tiles around it, NULL without any.

    The sites offered to a tile are one array, so comparing makes no row per pair.
    Points are few bytes but much work, so they are spread over all shuffle partitions.
    """
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    offered = (sites.select("site_x", "site_y", F.explode(around).alias("dx"), _tile("site_x", size).alias("tx"),
                            _tile("site_y", size).alias("ty"))
               .select("site_x", "site_y", (F.col("tx") + F.col("dx")).alias("tx"), "ty", F.explode(around).alias("dy"))
               .groupBy("tx", (F.col("ty") + F.col("dy")).alias("ty")).agg(F.collect_list(F.struct("site_x", "site_y")).alias("sites")))
    away = lambda site: F.struct(F.hypot(F.col("x") - site.site_x, F.col("y") - site.site_y).alias("away"),
                                 site.site_x.alias("site_x"), site.site_y.alias("site_y"))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (points.withColumns({"tx": _tile("x", size), "ty": _tile("y", size)}).repartition(tasks, "tx", "ty")
            .join(offered, ["tx", "ty"], "left").select("x", "y", F.array_min(F.transform("sites", away)).alias("near")))


def nearest_sites(points: DataFrame, sites: DataFrame, first_tile: float = FIRST_TILE) -> DataFrame:
    """The nearest of ``sites`` for every distinct point: x, y, site_x, site_y.

    Both tables have ``x`` and ``y`` in metres; rows without a coordinate are
    ignored. Of equally near sites the one with the smallest x counts, then the
    smallest y. Without any site the result is empty. ``first_tile`` changes the
    work, never the result.
    """
    known = lambda table: table.where("x IS NOT NULL AND y IS NOT NULL").select("x", "y").distinct()
    left, found, size = known(points), [], first_tile
    sites = materialize(known(sites).select(F.col("x").alias("site_x"), F.col("y").alias("site_y")), "sites")
    while True:
        near = materialize(_nearest_offered(left, sites, size), "nearest")
        final = F.coalesce(F.col("near.away") < size, F.lit(False)) if size < FARTHEST else F.col("near").isNotNull()
        found.append(near.where(final).select("x", "y", "near.site_x", "near.site_y"))
        left = near.where(~final).select("x", "y")
        if size >= FARTHEST or left.isEmpty():
            return reduce(DataFrame.union, found)
        size *= TILE_GROWTH
