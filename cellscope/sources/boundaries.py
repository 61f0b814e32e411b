"""Municipality boundary features.

Features arrive either as a table with one row per feature (properties as
columns, geometry as ``STRUCT<type, coordinates>`` with GeoJSON coordinate
text) or as GeoJSON: a FeatureCollection file, or one feature per line.
Both are turned into the same feature table. Coordinates stay as text
until a job parses them, so a reader never pays for geometry it drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (DoubleType, LongType, MapType, StringType, StructField, StructType, ArrayType)

from cellscope.functions import geometry as geo

FEATURE_COLUMNS = ("gisco_id", "cntr_code", "lau_name", "pop_2021", "area_km2", "geometry")

# GeoJSON properties of a municipality feature and the columns they feed.
GEOJSON_PROPERTIES = {"GISCO_ID": "gisco_id", "CNTR_CODE": "cntr_code", "LAU_NAME": "lau_name",
                      "POP_2021": "pop_2021", "AREA_KM2": "area_km2"}

_GEOMETRY = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])
_FEATURE = StructType([StructField("type", StringType()),
                       StructField("properties", MapType(StringType(), StringType())),
                       StructField("geometry", _GEOMETRY)])
_COLLECTION = StructType([StructField("type", StringType()), StructField("features", ArrayType(_FEATURE))])


def _from_geojson_features(features: DataFrame) -> DataFrame:
    props = F.col("properties")

    def prop(name):
        return F.coalesce(props[name], props[name.lower()])

    return features.select(
        prop("GISCO_ID").alias("gisco_id"),
        prop("CNTR_CODE").alias("cntr_code"),
        prop("LAU_NAME").alias("lau_name"),
        prop("POP_2021").try_cast(LongType()).alias("pop_2021"),
        prop("AREA_KM2").try_cast(DoubleType()).alias("area_km2"),
        F.col("geometry"),
    )


def read_geojson_file(spark: SparkSession, path: str, one_feature_per_line: bool = False) -> DataFrame:
    """Read GeoJSON features into the feature table.

    A FeatureCollection file is one JSON record read by one task, so very
    large boundary sets are better landed one feature per line (or
    converted to Parquet once). The coordinates field is declared as
    text: Spark then keeps the raw JSON array, whatever its depth.
    """
    if one_feature_per_line:
        features = spark.read.schema(_FEATURE).json(path)
    else:
        features = spark.read.schema(_COLLECTION).option("multiLine", True).json(path) \
            .select(F.inline("features"))
    return _from_geojson_features(features)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The boundary feature table from Parquet or GeoJSON."""
    lowered = path.lower()
    if lowered.endswith(".geojson") or lowered.endswith(".json"):
        return read_geojson_file(spark, path)
    if lowered.endswith(".geojsonl") or lowered.endswith(".jsonl") or lowered.endswith(".ndjson"):
        return read_geojson_file(spark, path, one_feature_per_line=True)
    return spark.read.parquet(path)


def parse_features(features: DataFrame) -> DataFrame:
    """Typed properties plus parsed, depth-normalised coordinates.

    ``parts`` holds parts, rings, vertices and (x, y) exactly as written;
    a Polygon's rings become the single part. Counts include closing
    vertices.
    """
    parts = geo.parse_parts("geometry.type", "geometry.coordinates")
    return features.select(
        "gisco_id", "cntr_code", "lau_name",
        F.col("pop_2021").cast("bigint").alias("pop_2021"),
        F.col("area_km2").cast("double").alias("area_km2"),
        F.col("geometry.type").alias("geom_type"),
        parts.alias("parts"),
    ).withColumns({
        "n_parts": geo.count_parts("parts"),
        "n_rings": geo.count_rings("parts"),
        "n_vertices": geo.count_vertices("parts"),
    })
