"""Activity queries over the event tables.

``comp`` is the compressed-events table and ``full`` the full-events
table, both ``user_id STRING, cell_id STRING, timestamp TIMESTAMP_NTZ,
date DATE``. Hours are wall-clock buckets (:func:`hour_bucket`). Counts of
distinct users skip NULL ids and count the empty id; NULL keys form their
own groups; ascending orders put NULL last.

Distinct counts use Spark's distinct aggregation, which first
deduplicates on (group, user) and then counts per group, so a group
holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellscope import DEFAULT_DAY
from cellscope.functions.time import DAY_HOURS, day_period, hour_bucket
from cellscope.layout import as_date
from cellscope.plans.sql_fragments import COMP_CTE, FULL_CTE


def events_per_hour(comp: DataFrame) -> DataFrame:
    """Compressed rows per clock hour (every group counts twice), by hour."""
    return comp.groupBy(hour_bucket("timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("event_count")) \
        .orderBy(F.col("hour").asc_nulls_last())


EVENTS_PER_HOUR_SQL = "WITH " + COMP_CTE + """
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS event_count
FROM comp GROUP BY 1 ORDER BY 1 NULLS LAST"""


def unique_users_per_hour(comp: DataFrame) -> DataFrame:
    """Distinct users per clock hour of the compressed events, by hour."""
    return comp.groupBy(hour_bucket("timestamp").alias("hour")) \
        .agg(F.count_distinct("user_id").alias("unique_user_count")) \
        .orderBy(F.col("hour").asc_nulls_last())


UNIQUE_USERS_PER_HOUR_SQL = "WITH " + COMP_CTE + """
SELECT date_trunc('hour', timestamp) AS hour, count(DISTINCT user_id) AS unique_user_count
FROM comp GROUP BY 1 ORDER BY 1 NULLS LAST"""


def cell_count_per_user_per_day(comp: DataFrame) -> DataFrame:
    """Distinct cells per user and date of the compressed events."""
    return comp.groupBy("user_id", "date").agg(F.count_distinct("cell_id").alias("unique_cell_count"))


CELL_COUNT_PER_USER_PER_DAY_SQL = "WITH " + COMP_CTE + """
SELECT user_id, date, count(DISTINCT cell_id) AS unique_cell_count FROM comp GROUP BY 1, 2"""


def events_per_hour_on_day(full: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """True event volume per clock hour of one calendar date, by hour."""
    return full.where(F.col("date") == F.lit(as_date(day))) \
        .groupBy(hour_bucket("timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("event_count")) \
        .orderBy("hour")


EVENTS_PER_HOUR_ON_DAY_SQL = "WITH " + FULL_CTE + """
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS event_count
FROM full_events WHERE date = DATE '2024-10-01' GROUP BY 1 ORDER BY 1"""


def unique_locations_per_user_per_day(full: DataFrame) -> DataFrame:
    """Distinct cells per user and date of the full events, by user and date."""
    return full.groupBy("user_id", "date").agg(F.count_distinct("cell_id").alias("unique_locations")) \
        .orderBy(F.col("user_id").asc_nulls_last(), F.col("date").asc_nulls_last())


UNIQUE_LOCATIONS_PER_USER_PER_DAY_SQL = "WITH " + FULL_CTE + """
SELECT user_id, date, count(DISTINCT cell_id) AS unique_locations
FROM full_events GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""


def user_location_distribution(full: DataFrame) -> DataFrame:
    """Histogram of users by their number of distinct cells over the whole table.

    All NULL user ids together count as one user.
    """
    per_user = full.groupBy("user_id").agg(F.count_distinct("cell_id").alias("unique_locations"))
    return per_user.groupBy("unique_locations").agg(F.count(F.lit(1)).alias("user_count")) \
        .orderBy("unique_locations")


USER_LOCATION_DISTRIBUTION_SQL = "WITH " + FULL_CTE + """
SELECT unique_locations, count(*) AS user_count FROM (
    SELECT user_id, count(DISTINCT cell_id) AS unique_locations FROM full_events GROUP BY user_id
) GROUP BY 1 ORDER BY 1"""


def table_row_count(table: DataFrame) -> DataFrame:
    """Row count of a table, repeats and NULLs included, as one row."""
    return table.agg(F.count(F.lit(1)).alias("count"))


TABLE_ROW_COUNT_SQL = "WITH " + COMP_CTE + """
SELECT count(*) AS count FROM comp"""


def daily_active_users(full: DataFrame) -> DataFrame:
    """Distinct users and event rows per calendar date, by date."""
    return full.groupBy("date").agg(F.count_distinct("user_id").alias("user_count"),
                                    F.count(F.lit(1)).alias("event_count")) \
        .orderBy(F.col("date").asc_nulls_last())


DAILY_ACTIVE_USERS_SQL = "WITH " + FULL_CTE + """
SELECT date, count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM full_events GROUP BY 1 ORDER BY 1 NULLS LAST"""


def unique_users_per_cell_per_hour(full: DataFrame) -> DataFrame:
    """Distinct users and event rows per cell and clock hour."""
    return full.groupBy("cell_id", hour_bucket("timestamp").alias("hour")).agg(
        F.count_distinct("user_id").alias("user_count"), F.count(F.lit(1)).alias("event_count"))


UNIQUE_USERS_PER_CELL_PER_HOUR_SQL = "WITH " + FULL_CTE + """
SELECT cell_id, date_trunc('hour', timestamp) AS hour, count(DISTINCT user_id) AS user_count,
       count(*) AS event_count
FROM full_events GROUP BY 1, 2"""


def events_per_cell_per_day(full: DataFrame) -> DataFrame:
    """Event rows and distinct users per cell and date."""
    return full.groupBy("cell_id", "date").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("user_count"))


EVENTS_PER_CELL_PER_DAY_SQL = "WITH " + FULL_CTE + """
SELECT cell_id, date, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM full_events GROUP BY 1, 2"""


def activity_by_hour_of_day(full: DataFrame, day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Event rows and distinct users by hour of day over all dates, by hour."""
    return full.where(F.col("timestamp").isNotNull()) \
        .groupBy(F.hour("timestamp").alias("hour_of_day"), day_period("timestamp", day_hours).alias("period")) \
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("user_count")) \
        .select(F.col("hour_of_day").cast("int"), "period", "event_count", "user_count") \
        .orderBy("hour_of_day")


ACTIVITY_BY_HOUR_OF_DAY_SQL = "WITH " + FULL_CTE + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
       CASE WHEN hour(timestamp) BETWEEN 7 AND 19 THEN 'day' ELSE 'night' END AS period,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM full_events WHERE timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""


def top_cells_by_events(full: DataFrame, day=DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The ``k`` busiest cells of one date by event rows, with distinct users.

    Ties go to the smaller cell id (byte order). Per-cell counts are
    aggregated in parallel; only the top ``k`` of them are ranked, through
    a per-partition top-k and one small merge.
    """
    per_cell = full.where((F.col("date") == F.lit(as_date(day))) & F.col("cell_id").isNotNull()) \
        .groupBy("cell_id").agg(F.count(F.lit(1)).alias("event_count"),
                                F.count_distinct("user_id").alias("user_count"))
    top = per_cell.orderBy(F.desc("event_count"), F.asc("cell_id")).limit(k)
    order = Window.orderBy(F.desc("event_count"), F.asc("cell_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "cell_id", "event_count", "user_count")


TOP_CELLS_BY_EVENTS_SQL = "WITH " + FULL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, cell_id) AS INTEGER) AS rank,
       cell_id, event_count, user_count
FROM (SELECT cell_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count
      FROM full_events WHERE date = DATE '2024-10-01' AND cell_id IS NOT NULL GROUP BY 1)
ORDER BY event_count DESC, cell_id LIMIT 10"""
