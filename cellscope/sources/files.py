"""Folders whose Parquet files do not share one schema.

A day folder may hold files of both event feeds, and a cell snapshot
folder files of two vendors, with different column sets and types. Spark
reads one schema per scan, so the files are listed (Spark's ``binaryFile``
source, paths only), grouped by their own schema, and each group is read
in one scan. The number of scans is the number of distinct schemas, not
the number of files.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, functions as F


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Every ``*.parquet`` file under ``folder`` (hidden and stray files skipped)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true").load(folder).select("path")
    return sorted(r.path for r in listing.collect())


def read_by_schema(spark: SparkSession, folder: str) -> list[DataFrame]:
    """One DataFrame per distinct file schema under ``folder``, each with a ``_file`` column."""
    groups: dict[str, list[str]] = defaultdict(list)
    for path in list_parquet_files(spark, folder):
        groups[spark.read.parquet(path).schema.json()].append(path)
    return [spark.read.parquet(*paths).withColumn("_file", F.input_file_name()) for paths in groups.values()]
