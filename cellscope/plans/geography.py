"""Cells, boundaries and their placement: tables and checks.

The boundary table is small (one row per municipality) but its rows are
large; the cell table is small next to the events. These plans therefore
stay per-row expressions and equi-joins, and leave every event-sized
table out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellscope import DEFAULT_COUNTRY, DEFAULT_DAY
from cellscope.functions import geometry as geo
from cellscope.functions.projection import with_projected
from cellscope.layout import as_date
from cellscope.operators.cell_mapping import area_shapes
from cellscope.operators.spatial import points_in_polygons
from cellscope.plans.sql_fragments import CELLS_PROJECTED_CTE, INSIDE_CTE, PARSED_FEATURES_CTE
from cellscope.sources.boundaries import parse_features


def reproject_points(cells: DataFrame) -> DataFrame:
    """Every cell row with its EPSG:3035 position."""
    return with_projected(cells.select("cell_id", "longitude", "latitude"))


def read_geojson(features: DataFrame) -> DataFrame:
    """One row per feature: typed properties, parsed parts and their counts."""
    return parse_features(features)


def normalize_boundaries(features: DataFrame) -> DataFrame:
    """Every boundary as a MultiPolygon; a Polygon becomes a one-part MultiPolygon."""
    return features.select(
        "gisco_id", F.lit("MultiPolygon").alias("geom_type"),
        geo.parse_parts("geometry.type", "geometry.coordinates").alias("coordinates"))


def load_lau_frame(features: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The area table of one country: lau_id, country_code, lau_name, geometry."""
    return features.where(F.col("cntr_code") == country).select(
        F.col("gisco_id").alias("lau_id"), F.col("cntr_code").alias("country_code"), "lau_name",
        geo.parse_parts("geometry.type", "geometry.coordinates").alias("geometry"))


def lau_geometry_summary(features: DataFrame) -> DataFrame:
    """Per area: parts, rings, vertices, bounding box and planar area in m²."""
    parsed = parse_features(features)
    return parsed.select(
        "gisco_id", "n_parts", "n_rings", "n_vertices",
        *[c.alias(n) for n, c in geo.bounds("parts").items()],
        geo.planar_area("parts").alias("area_m2"))


def validate_boundaries(features: DataFrame) -> DataFrame:
    """Per feature: known type, parseable coordinates, closed and long-enough rings, id prefix."""
    gtype = F.col("geometry.type")
    parts = geo.parse_parts(gtype, "geometry.coordinates")
    checked = features.select("gisco_id", "cntr_code", gtype.alias("_type"), parts.alias("_parts"))
    parsed = F.col("_parts").isNotNull()
    return checked.select(
        "gisco_id",
        F.coalesce(F.col("_type").isin("Polygon", "MultiPolygon"), F.lit(False)).alias("type_ok"),
        parsed.alias("parsed"),
        F.coalesce(parsed & geo.rings_closed("_parts"), F.lit(False)).alias("rings_closed"),
        F.coalesce(parsed & geo.rings_long_enough("_parts"), F.lit(False)).alias("rings_long_enough"),
        F.coalesce(F.startswith(F.col("gisco_id"), F.concat(F.col("cntr_code"), F.lit("_"))),
                   F.lit(False)).alias("id_prefix_ok"))


def _position_reason() -> F.Column:
    lon, lat = F.col("longitude"), F.col("latitude")
    return F.when(lon.isNull() | lat.isNull(), F.lit("no_position")) \
        .when(~lon.between(-180, 180) | ~lat.between(-90, 90), F.lit("out_of_range")) \
        .otherwise(F.lit("outside"))


def validate_cell_plan(cells: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Per cell row: missing, impossible or zero position, expiry, padded and repeated ids.

    Repeated ids are found with a count per id joined back, not a window,
    so one very common id never lands whole in a single task.
    """
    repeats = cells.groupBy(F.col("cell_id").alias("_rid")).agg((F.count(F.lit(1)) > 1).alias("id_repeated"))
    lon, lat = F.col("longitude"), F.col("latitude")
    both = lon.isNotNull() & lat.isNotNull()
    cell = F.col("cell_id")
    return cells.join(repeats, cell.eqNullSafe(F.col("_rid")), "left").select(
        cell,
        (lon.isNull() | lat.isNull()).alias("no_position"),
        F.coalesce(both & (~lon.between(-180, 180) | ~lat.between(-90, 90)), F.lit(False)).alias("out_of_range"),
        F.coalesce(both & (lon == 0) & (lat == 0), F.lit(False)).alias("zero_position"),
        F.coalesce(F.to_date("valid_date_end") < F.lit(as_date(day)), F.lit(False)).alias("expired"),
        F.coalesce(cell != F.regexp_replace(cell, r"^\s+|\s+$", ""), F.lit(False)).alias("padded_id"),
        F.coalesce(F.col("id_repeated"), F.lit(False)).alias("id_repeated"))


def cells_without_area(mapping: DataFrame) -> DataFrame:
    """Cell rows placed in no area of the mapping, with the reason."""
    return mapping.where(F.col("lau_id").isNull()).select(
        "cell_id", "longitude", "latitude", _position_reason().alias("reason"))


def cell_relocations(cells: DataFrame, features: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cell ids listed at two or more distinct positions, each position with its area."""
    positions = cells.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()) \
        .select("cell_id", "longitude", "latitude").distinct()
    moved = positions.groupBy("cell_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("cell_id")
    relocated = with_projected(positions.join(moved, "cell_id"))
    shapes = area_shapes(features, country)
    inside = points_in_polygons(relocated.select("x", "y"), shapes, ["gisco_id"])
    return relocated.join(inside, ["x", "y"], "left").select(
        "cell_id", "longitude", "latitude", F.col("gisco_id").alias("lau_id"))


# Plain-SQL statements of the geography queries over the raw feeds.
_GEO_BASE = "WITH " + INSIDE_CTE

REPROJECT_POINTS_SQL = "WITH " + CELLS_PROJECTED_CTE + """
SELECT cell_id, longitude, latitude, x, y FROM cells_xy"""

CELLS_IN_AREAS_SQL = _GEO_BASE + """
SELECT cell_id, longitude, latitude, gisco_id, cntr_code FROM cell_areas_all"""

CELL_AREA_LOOKUP_SQL = _GEO_BASE + """
SELECT cell_id, lau_id, lau_name FROM cell_lau"""

MAP_CELLS_TO_LAU_SQL = _GEO_BASE + """,
ee_inside AS (
    SELECT i.x, i.y, s.gisco_id, s.cntr_code, s.lau_name FROM inside i JOIN shapes s USING (gisco_id)
    WHERE s.cntr_code = 'EE'
)
SELECT c.cell_id, c.latitude, c.longitude, c.valid_date_end, e.gisco_id AS lau_id, e.cntr_code AS country_code,
       e.lau_name
FROM cells_xy c LEFT JOIN ee_inside e ON c.x = e.x AND c.y = e.y"""

CELLS_WITHOUT_AREA_SQL = _GEO_BASE + """,
ee_inside AS (
    SELECT DISTINCT i.x, i.y FROM inside i JOIN shapes s USING (gisco_id) WHERE s.cntr_code = 'EE'
)
SELECT c.cell_id, c.longitude, c.latitude,
       CASE WHEN c.longitude IS NULL OR c.latitude IS NULL THEN 'no_position'
            WHEN c.longitude NOT BETWEEN -180 AND 180 OR c.latitude NOT BETWEEN -90 AND 90 THEN 'out_of_range'
            ELSE 'outside' END AS reason
FROM cells_xy c LEFT JOIN ee_inside e ON c.x = e.x AND c.y = e.y WHERE e.x IS NULL"""

UNION_CELL_FILES_SQL = """
SELECT cell_id, latitude, longitude, valid_date_end, technology, azimuth, CAST(NULL AS VARCHAR) AS band
FROM cell_export
UNION ALL
SELECT cell_id, latitude, longitude, CAST(valid_date_end AS TIMESTAMP), NULL, NULL, band FROM cell_export_nr"""

VALIDATE_CELL_PLAN_SQL = "WITH u AS (" + UNION_CELL_FILES_SQL + """
), reps AS (SELECT cell_id, count(*) > 1 AS id_repeated FROM u GROUP BY cell_id)
SELECT u.cell_id,
       u.longitude IS NULL OR u.latitude IS NULL AS no_position,
       coalesce(u.longitude IS NOT NULL AND u.latitude IS NOT NULL
                AND (u.longitude NOT BETWEEN -180 AND 180 OR u.latitude NOT BETWEEN -90 AND 90), false) AS out_of_range,
       coalesce(u.longitude = 0 AND u.latitude = 0, false) AS zero_position,
       coalesce(CAST(u.valid_date_end AS DATE) < DATE '2024-10-01', false) AS expired,
       coalesce(u.cell_id <> regexp_replace(u.cell_id, '^\\s+|\\s+$', '', 'g'), false) AS padded_id,
       coalesce(r.id_repeated, false) AS id_repeated
FROM u LEFT JOIN reps r ON u.cell_id IS NOT DISTINCT FROM r.cell_id"""

CELL_RELOCATIONS_SQL = _GEO_BASE + """,
ee_inside AS (
    SELECT i.x, i.y, i.gisco_id FROM inside i JOIN shapes s USING (gisco_id) WHERE s.cntr_code = 'EE'
),
positions_by_cell AS (
    SELECT DISTINCT cell_id, longitude, latitude, x, y FROM cells_xy
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
moved AS (SELECT cell_id FROM positions_by_cell GROUP BY cell_id HAVING count(*) >= 2)
SELECT p.cell_id, p.longitude, p.latitude, e.gisco_id AS lau_id
FROM positions_by_cell p JOIN moved USING (cell_id) LEFT JOIN ee_inside e ON p.x = e.x AND p.y = e.y"""

READ_GEOJSON_SQL = "WITH " + PARSED_FEATURES_CTE + """
SELECT gisco_id, cntr_code, lau_name, pop_2021, area_km2, geom_type, parts,
       len(parts) AS n_parts,
       list_sum(list_transform(parts, lambda p: len(p))) AS n_rings,
       list_sum(list_transform(parts, lambda p: list_sum(list_transform(p, lambda r: len(r))))) AS n_vertices
FROM parsed"""

NORMALIZE_BOUNDARIES_SQL = "WITH " + PARSED_FEATURES_CTE + """
SELECT gisco_id, 'MultiPolygon' AS geom_type, parts AS coordinates FROM parsed"""

LOAD_LAU_SQL = "WITH " + PARSED_FEATURES_CTE + """
SELECT gisco_id AS lau_id, cntr_code AS country_code, lau_name, parts AS geometry FROM parsed WHERE cntr_code = 'EE'"""

LAU_GEOMETRY_SUMMARY_SQL = "WITH " + PARSED_FEATURES_CTE + """,
rings AS (
    SELECT gisco_id, p, r, parts[p][r] AS ring
    FROM parsed, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p),
         LATERAL (SELECT unnest(generate_series(1, len(parts[p]))) AS r)
),
ring_areas AS (
    SELECT gisco_id, p, r,
           abs(list_sum(list_transform(generate_series(1, len(ring) - 1),
               lambda i: ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2]))) / 2.0 AS a
    FROM rings
),
areas AS (
    SELECT gisco_id, sum(CASE WHEN r = 1 THEN a ELSE -a END) AS area_m2 FROM ring_areas GROUP BY gisco_id
),
vertices AS (
    SELECT gisco_id, min(ring[i][1]) AS min_x, min(ring[i][2]) AS min_y, max(ring[i][1]) AS max_x,
           max(ring[i][2]) AS max_y
    FROM rings, LATERAL (SELECT unnest(generate_series(1, len(ring))) AS i)
    GROUP BY gisco_id
)
SELECT f.gisco_id, len(f.parts) AS n_parts,
       list_sum(list_transform(f.parts, lambda p: len(p))) AS n_rings,
       list_sum(list_transform(f.parts, lambda p: list_sum(list_transform(p, lambda r: len(r))))) AS n_vertices,
       v.min_x, v.min_y, v.max_x, v.max_y, a.area_m2
FROM parsed f JOIN vertices v USING (gisco_id) JOIN areas a USING (gisco_id)"""

VALIDATE_BOUNDARIES_SQL = """
WITH typed AS (
    SELECT gisco_id, cntr_code, geometry.type AS t,
           TRY_CAST(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                         WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END AS DOUBLE[][][][]) AS parts
    FROM lau_features
),
checked AS (
    SELECT *, parts IS NOT NULL AND coalesce(list_bool_and(list_transform(flatten(flatten(parts)),
              lambda v: len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL)), true) AS parsed
    FROM typed
)
SELECT gisco_id,
       coalesce(t IN ('Polygon', 'MultiPolygon'), false) AS type_ok,
       parsed,
       parsed AND coalesce(list_bool_and(list_transform(flatten(parts),
           lambda r: len(r) > 0 AND r[1] = r[len(r)])), true) AS rings_closed,
       parsed AND coalesce(list_bool_and(list_transform(flatten(parts), lambda r: len(r) >= 4)), true)
           AS rings_long_enough,
       coalesce(starts_with(gisco_id, cntr_code || '_'), false) AS id_prefix_ok
FROM checked"""
