"""Event compression: first and last sighting per user, cell and hour.

Each group of (user, cell, calendar date, hour of day) keeps exactly two
rows, its earliest and its latest time. A group with a single distinct
time therefore yields two identical rows, so "compression" can grow a
table of sparse sightings; the row count is always even. Grouping by the
date as well as the hour keeps folders that hold late rows from merging
sightings of different days.

The plan is one hash aggregate with a map-side partial aggregate: every
task reduces its rows to one (min, max) pair per group before the
shuffle, so a device or cell holding a large share of all rows costs no
more shuffle volume than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def compress_events(raw: DataFrame) -> DataFrame:
    """``(user_id, cell_id, timestamp)`` rows of first and last sightings.

    NULL keys form their own groups; a group whose times are all NULL
    yields two NULL times. Column types are kept.
    """
    ts = F.col("timestamp")
    groups = raw.groupBy(
        "user_id", "cell_id", F.to_date(ts).alias("_date"), F.hour(ts).alias("_hour"),
    ).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    return groups.select("user_id", "cell_id", F.explode(F.array("_first", "_last")).alias("timestamp"))


def count_groups(raw: DataFrame, keys=()) -> DataFrame:
    """Number of compression groups, optionally per extra key columns."""
    ts = F.col("timestamp")
    return raw.groupBy(*keys, "user_id", "cell_id", F.to_date(ts).alias("_date"), F.hour(ts).alias("_hour")) \
        .agg(F.count(F.lit(1)).alias("_rows")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("groups"), F.sum("_rows").alias("raw_rows"))
