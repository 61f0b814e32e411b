"""The warehouse: named Parquet tables under one root folder.

Four tables make the warehouse: ``mobile_events_compressed``,
``mobile_events_uncompressed``, ``cell_plan`` and ``lau``. Writes go
through Spark's file commit protocol, so readers never see a half-written
file set, and a failed write raises. Every load overwrites, so loading
twice leaves one copy of the rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, StringType, StructField, StructType,
                               TimestampNTZType)

COMPRESSED_EVENTS = "mobile_events_compressed"
FULL_EVENTS = "mobile_events_uncompressed"
CELL_PLAN = "cell_plan"
CELL_MAPPING = "cells_with_lau"
LAU = "lau"

EVENT_SCHEMA = StructType([StructField("user_id", StringType()), StructField("cell_id", StringType()),
                           StructField("timestamp", TimestampNTZType()), StructField("date", DateType())])
COMPRESSED_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField("load_day", DateType())])
CELL_PLAN_SCHEMA = StructType([StructField("cell_id", StringType()), StructField("latitude", DoubleType()),
                               StructField("longitude", DoubleType()), StructField("date", DateType())])
LAU_SCHEMA = StructType([StructField("lau_id", StringType()), StructField("country_code", StringType()),
                         StructField("lau_name", StringType()),
                         StructField("geometry", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType())))))])

# The folder a row of the full-events table was loaded from; the table is
# partitioned by it so that reloading one day replaces only that day.
LOAD_DAY = "load_day"
# Within a day of the full-events table: the streaming batch that wrote a row, or WHOLE_DAY for a load of the folder.
LOAD_BATCH = "load_batch"
WHOLE_DAY = -1


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns in order, raising when one is missing or mistyped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in fields:
            raise ValueError(f"{name}: column {f.name} is missing")
        if fields[f.name] != f.dataType:
            raise ValueError(f"{name}: column {f.name} is {fields[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return df.select(*[f.name for f in schema.fields])


class Warehouse:
    """Tables stored as Parquet folders ``<root>/<name>`` and exposed as views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A table's rows; with ``schema`` a table without files is empty instead of an error."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def _written(self, name: str, schema: StructType) -> DataFrame:
        """Read a table just written, and let views over the warehouse see its new files."""
        for view in self.spark.catalog.listTables():
            if view.isTemporary:
                self.spark.catalog.refreshTable(view.name)
        return self.read(name, schema)

    def register(self, name: str, view: str | None = None) -> DataFrame:
        """Expose a table to SQL under its name (or ``view``)."""
        df = self.read(name)
        df.createOrReplaceTempView(view or name)
        return df

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Drop and recreate a table with the rows and columns of ``df``."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self._written(name, df.schema)

    def refill(self, df: DataFrame, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Empty a table and refill it, keeping its definition.

        The rows must fit the existing definition (or ``schema`` for a new
        table); a mismatch raises before anything is written.
        """
        target = self.read(name).schema if self.exists(name) else schema
        conformed = check_schema(df, target, name)
        conformed.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return self._written(name, conformed.schema)

    def replace_partition(self, df: DataFrame, name: str, partition_col: str, value,
                          partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace one partition with the rows of ``df``, also when ``df`` is empty; keep the others."""
        df.drop(partition_col).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path(name)}/{partition_col}={value}")
        return self._written(name, df.schema)


def events_view(df: DataFrame) -> DataFrame:
    """The four event columns of an event table, without storage columns."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])
