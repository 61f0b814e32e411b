"""Placing planned cells in municipalities.

The spatial join runs once per distinct projected position, never per
event: cells are few next to events, and each area query then needs only
an equi-join of events with the small (cell_id, area) lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellscope import DEFAULT_COUNTRY
from cellscope.functions.projection import with_projected
from cellscope.operators.spatial import DEFAULT_BAND_HEIGHT, DEFAULT_TILE_SIZE, points_in_polygons
from cellscope.sources.boundaries import parse_features


def area_shapes(features: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Parsed areas of one country (all countries when ``country`` is None)."""
    if country is not None:
        features = features.where(F.col("cntr_code") == country)
    return parse_features(features).select("gisco_id", "cntr_code", "lau_name", "parts")


def cells_in_areas(cells: DataFrame, features: DataFrame, country: str | None = None,
                   tile_size: float = DEFAULT_TILE_SIZE, band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Inner spatial join: every cell row with each area strictly containing it.

    Returns the cell columns plus x, y and gisco_id, cntr_code, lau_name.
    Repeated cell rows repeat pairs.
    """
    shapes = area_shapes(features, country)
    projected = with_projected(cells)
    inside = points_in_polygons(projected.select("x", "y"), shapes, ["gisco_id"],
                                tile_size=tile_size, band_height=band_height)
    names = shapes.select("gisco_id", "cntr_code", "lau_name")
    return projected.join(inside, ["x", "y"]).join(names, "gisco_id")


def map_cells_to_lau(cells: DataFrame, features: DataFrame, country: str = DEFAULT_COUNTRY,
                     tile_size: float = DEFAULT_TILE_SIZE, band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Every cell row with the area of ``country`` strictly containing it.

    One row per (cell row, matching area); a row matching nothing (or with
    a NULL coordinate) is kept once with NULL lau_id, country_code and
    lau_name. ``valid_date_end`` becomes TIMESTAMP_NTZ.
    """
    shapes = area_shapes(features, country)
    projected = with_projected(cells)
    inside = points_in_polygons(projected.select("x", "y"), shapes, ["gisco_id"],
                                tile_size=tile_size, band_height=band_height)
    names = shapes.select(F.col("gisco_id"), F.col("cntr_code").alias("country_code"), "lau_name")
    matched = projected.join(inside, ["x", "y"], "left").join(names, "gisco_id", "left")
    return matched.select(
        "cell_id", "latitude", "longitude",
        F.col("valid_date_end").cast("timestamp_ntz").alias("valid_date_end"),
        F.col("gisco_id").alias("lau_id"), "country_code", "lau_name",
    )


def cell_area_lookup(mapping: DataFrame) -> DataFrame:
    """Distinct (cell_id, lau_id, lau_name) pairs of a cell mapping, matched rows only."""
    return mapping.where(F.col("lau_id").isNotNull()).select("cell_id", "lau_id", "lau_name").distinct()
