"""Cell-plan exports of one snapshot folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampNTZType

from cellscope.sources.events import FOLDER_COLUMNS

# Column order of the combined cell table; further columns keep their
# first-seen order after these.
CELL_COLUMNS = ("cell_id", "latitude", "longitude", "valid_date_end")


def _conform(df: DataFrame) -> DataFrame:
    df = df.drop(*[c for c in FOLDER_COLUMNS if c in df.columns])
    if "valid_date_end" in df.columns and not isinstance(df.schema["valid_date_end"].dataType, TimestampNTZType):
        # A DATE becomes midnight of that date.
        df = df.withColumn("valid_date_end", F.col("valid_date_end").cast("timestamp_ntz"))
    if "cell_id" in df.columns:
        df = df.withColumn("cell_id", F.col("cell_id").cast("string"))
    return df


def union_cell_files(frames: list[DataFrame]) -> DataFrame:
    """Union-all of cell exports aligned by column name.

    Columns missing from an export are NULL for its rows; folder columns
    are dropped; nothing is deduplicated and ids keep their exact text.
    """
    conformed = [_conform(df) for df in frames]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)
    ordered = [c for c in CELL_COLUMNS if c in merged.columns]
    return merged.select(*ordered, *[c for c in merged.columns if c not in ordered])


def read_cell_files(spark: SparkSession, paths) -> DataFrame:
    """Read every cell export of a snapshot and combine them by name."""
    return union_cell_files([spark.read.parquet(p) for p in paths])


def read_cell_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell export of one snapshot folder, combined by column name."""
    from cellscope.sources.files import read_by_schema

    return union_cell_files([df.drop("_file") for df in read_by_schema(spark, folder)])
