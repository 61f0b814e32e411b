"""Population on the square grid of official statistics.

Users are counted at cells, but they are spread over the ground that a cell
serves. Each grid square belongs to the cell position nearest to its centre, and
the users of a position are shared evenly by its squares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cellscope.operators.nearest import nearest_sites
from cellscope.operators.sizing import materialize
from cellscope.operators.spatial import points_in_polygons, polygon_edges
from cellscope.plans.presence import REACH, users_at_full_hours

SQUARE = 1000


def squares_in_areas(shapes: DataFrame, size: int = SQUARE) -> DataFrame:
    """Centres (x, y) of the grid squares whose centre lies strictly inside an area.

    Only rows of squares that cross a polygon part are listed, each between the
    outermost edges of the part there, so that wide empty boxes stay small.
    """
    index = lambda value: F.floor((value - size / 2) / size)
    edges = polygon_edges(shapes, ["gisco_id"])
    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    rows = edges.withColumn("row", F.explode(F.sequence(index(low), index(high) + 1)))
    spans = rows.groupBy("gisco_id", "part_no", "row").agg(F.min(index(F.least("ax", "bx"))).alias("first"),
                                                           F.max(index(F.greatest("ax", "bx"))).alias("last"))
    centre = lambda number: number * size + size / 2
    centres = (spans.select("row", F.explode(F.sequence("first", F.col("last") + 1)).alias("column"))
               .select(centre(F.col("column")).alias("x"), centre(F.col("row")).alias("y")).distinct())
    return points_in_polygons(centres, shapes, ["gisco_id"]).select("x", "y").distinct()


def population_grid(events: DataFrame, lookup: DataFrame, positions: DataFrame, shapes: DataFrame, time: dt.datetime,
                    size: int = SQUARE) -> DataFrame:
    """Users per grid square at one full hour: south-west corner x and y in metres, and the square's share of users.

    Users stand at the cells of :func:`~cellscope.plans.presence.users_at_full_hours`.
    ``positions`` has one position per cell. A position too close to others to
    serve any square gives its users to the square with the nearest centre, so
    the shares add up to the users present.
    """
    moment = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    near = events.where(F.col("timestamp").between(moment(time - REACH), moment(time + REACH)))
    days = {(time - REACH).date(), (time + REACH).date()}
    present = users_at_full_hours(near, lookup, days).where(F.col("time") == moment(time))
    positions = materialize(positions, "cell-positions")
    users = materialize(present.groupBy("cell_id").agg(F.count("*").alias("users")).join(positions, "cell_id")
                        .groupBy("x", "y").agg(F.sum("users").alias("users")), "users-at-positions")
    squares = materialize(squares_in_areas(shapes, size), "squares")
    served = nearest_sites(squares, positions).select(F.col("site_x").alias("px"), F.col("site_y").alias("py"), "x", "y")
    at_position = users.select(F.col("x").alias("px"), F.col("y").alias("py"), "users")
    without = at_position.join(served, ["px", "py"], "left_anti").select(F.col("px").alias("x"), F.col("py").alias("y"))
    given = nearest_sites(without, squares).select(F.col("x").alias("px"), F.col("y").alias("py"),
                                                   F.col("site_x").alias("x"), F.col("site_y").alias("y"))
    ground = served.union(given)
    shares = ground.groupBy("px", "py").agg(F.count("*").alias("squares")).join(at_position, ["px", "py"])
    corner = lambda c: (F.col(c) - size / 2).cast("bigint").alias(c)
    return (ground.join(shares, ["px", "py"]).groupBy(corner("x"), corner("y"))
            .agg(F.sum(F.col("users") / F.col("squares")).alias("users")))
