"""Intermediate tables of one run, kept in the cluster's shared working folder.

Writing a table cuts lineage and survives lost executors: a later stage
re-reads files instead of recomputing. A workspace removes only tables
that it wrote itself.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import cellscope
from cellscope.session import new_run_dir


def tell_workers_package(spark: SparkSession) -> None:
    """Let Python workers import this package from its install path, wherever the driver was started.

    Executors without that path need the package by ``--py-files`` as usual.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(cellscope.__file__).parent.parent))


class Workspace:
    """Numbered Parquet tables under a fresh folder of the shared working folder."""

    def __init__(self, spark: SparkSession, label: str):
        tell_workers_package(spark)
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self.paths: dict[DataFrame, str] = {}
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; an empty table keeps its columns."""
        path = f"{self.root}/table-{self.count}"
        self.count += 1
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[saved] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table of this workspace that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(saved))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
