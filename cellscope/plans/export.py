"""Writing the population map as one GeoJSON FeatureCollection.

Features are serialised in parallel with ``to_json``; only the final text
lines, one per area, meet in the single task that writes the one file.
Their number is bounded by the number of areas, never by the events.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from cellscope.functions import geometry as geo

# The coordinate reference system member of the written collection.
CRS_MEMBER = '{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::3035"}}'

_READ_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("crs", StructType([StructField("type", StringType()),
                                   StructField("properties", StructType([StructField("name", StringType())]))])),
    StructField("features", ArrayType(StructType([
        StructField("type", StringType()),
        StructField("properties", StructType([StructField("lau_id", StringType()),
                                              StructField("lau_name", StringType()),
                                              StructField("user_count", LongType())])),
        StructField("geometry", StructType([
            StructField("type", StringType()),
            StructField("coordinates", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
        ])),
    ]))),
])


def feature_lines(population_map: DataFrame) -> DataFrame:
    """The collection as ordered text lines: header, one line per feature, footer."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct("lau_id", "lau_name", "user_count").alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
    ))
    numbered = population_map.select(feature.alias("_f"), "lau_id") \
        .withColumn("_n", F.row_number().over(Window.orderBy("lau_id")))
    total = F.count(F.lit(1)).over(Window.partitionBy())
    body = numbered.select(F.col("_n").cast("long").alias("_k"),
                           F.when(F.col("_n") < total, F.concat("_f", F.lit(","))).otherwise(F.col("_f")).alias("value"))
    spark = population_map.sparkSession
    header = spark.range(1).select(F.lit(0).cast("long").alias("_k"), F.lit(
        '{"type":"FeatureCollection","crs":' + CRS_MEMBER + ',"features":[').alias("value"))
    footer = spark.range(1).select(F.lit(2 ** 62).cast("long").alias("_k"), F.lit("]}").alias("value"))
    return header.unionByName(body).unionByName(footer)


def write_geojson(population_map: DataFrame, out_dir: str, file_name: str = "population.geojson") -> str:
    """Write one GeoJSON file into the fresh folder ``out_dir``; return its path."""
    spark = population_map.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    feature_lines(population_map).repartition(1).sortWithinPartitions("_k").select("value") \
        .write.mode("errorifexists").text(staging)
    target = f"{out_dir.rstrip('/')}/{file_name}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target))
    fs.delete(staging_path, True)
    return target


def read_population_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of a written population map: properties and their vertex count."""
    features = spark.read.schema(_READ_SCHEMA).option("multiLine", True).json(path).select(F.inline("features"))
    return features.select(
        F.col("properties.lau_id").alias("lau_id"), F.col("properties.lau_name").alias("lau_name"),
        F.col("properties.user_count").alias("user_count"),
        geo.count_vertices("geometry.coordinates").alias("n_vertices"))
