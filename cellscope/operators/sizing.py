"""Derived dimensions written once as tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellscope.session import new_run_dir


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared working folder and read it back.

    Lineage is cut, and lost executors re-read files instead of recomputing a
    spatial join. Joins with the table need no hints: Spark knows its size in
    bytes, broadcasts it while small, and splits skewed partitions otherwise.
    """
    path = new_run_dir(df.sparkSession, f"materialized-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
