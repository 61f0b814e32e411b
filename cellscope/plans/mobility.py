"""Mobility indicators built on the area lookup: home and work areas, commuting flows, dwell times.

Both reduce events per (user, area, date) first, so a device seen far more
often than others is folded by map-side aggregation before any shuffle,
and no per-user history is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellscope.functions.time import DAY_HOURS, day_period
from cellscope.plans.areas import with_area
from cellscope.plans.sql_fragments import COMP_CTE, FULL_CTE, INSIDE_CTE, RAW_DAY_CTE


def most_frequent_area(full: DataFrame, lookup: DataFrame, period: str,
                       day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Per user, the area seen on the most distinct dates during ``period`` ('day' or 'night').

    Ties go to the smaller area id. Returns user_id, lau_id, lau_name and
    the number of dates as ``dates``.
    """
    seen = full.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
                      & (day_period("timestamp", day_hours) == period))
    dates = with_area(seen.select("user_id", "cell_id", "date"), lookup) \
        .select("user_id", "lau_id", "lau_name", "date").distinct() \
        .groupBy("user_id", "lau_id", "lau_name").agg(F.count(F.lit(1)).alias("dates"))
    best = dates.groupBy("user_id").agg(F.min_by(
        F.struct("lau_id", "lau_name", "dates"), F.struct((-F.col("dates")).alias("n"), F.col("lau_id"))
    ).alias("_top"))
    return best.select("user_id", F.col("_top.lau_id").alias("lau_id"), F.col("_top.lau_name").alias("lau_name"),
                       F.col("_top.dates").alias("dates"))


def home_area_per_user(full: DataFrame, lookup: DataFrame, day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Each user's home area: the area seen on the most distinct dates during night hours.

    Night is every hour outside ``day_hours`` of a date, as in the
    day-and-night population. Ties go to the smaller area id. Users never
    seen at night in a placed cell have no row.
    """
    return most_frequent_area(full, lookup, "night", day_hours).withColumnRenamed("dates", "nights")


def commuting_flows(full: DataFrame, lookup: DataFrame, day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Users per (home area, work area) pair.

    Home is the most frequent night area and work the most frequent
    day-hours area of a user (see :func:`most_frequent_area`); users
    lacking either are not counted. Both sides hold one row per user, so
    the join is between two user-sized tables with unique keys.
    """
    home = most_frequent_area(full, lookup, "night", day_hours) \
        .select("user_id", F.col("lau_id").alias("home_lau_id"), F.col("lau_name").alias("home_lau_name"))
    work = most_frequent_area(full, lookup, "day", day_hours) \
        .select("user_id", F.col("lau_id").alias("work_lau_id"), F.col("lau_name").alias("work_lau_name"))
    return home.join(work, "user_id").groupBy("home_lau_id", "home_lau_name", "work_lau_id", "work_lau_name") \
        .agg(F.count(F.lit(1)).alias("user_count"))


# The statements read every folder of the event days and only times dated on those days.
_DAYS = "BETWEEN DATE '2024-09-29' AND DATE '2024-10-02'"


def _every_day(cte: str) -> str:
    return cte.replace("WHERE year = 2024 AND month = 10 AND day = 1", f"WHERE make_date(year, month, day) {_DAYS}")


FULL_DAYS_CTE = _every_day(FULL_CTE)

HOME_AREA_PER_USER_SQL = "WITH " + FULL_DAYS_CTE + ",\n" + INSIDE_CTE + """,
nights AS (
    SELECT e.user_id, l.lau_id, l.lau_name, count(DISTINCT e.date) AS nights
    FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id
    WHERE e.user_id IS NOT NULL AND e.date """ + _DAYS + """ AND hour(e.timestamp) NOT BETWEEN 7 AND 19
    GROUP BY 1, 2, 3
)
SELECT user_id, lau_id, lau_name, nights FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nights DESC, lau_id) AS rn FROM nights
) WHERE rn = 1"""


def dwell_time_per_user_per_area(comp: DataFrame, lookup: DataFrame) -> DataFrame:
    """First and last sighting and the minutes between them, per user, area and date.

    Compressed events keep each hour's first and last sighting, so the
    day's extremes per area are exactly those of the raw events. Rows
    without a user or time are left out.
    """
    seen = with_area(comp.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()), lookup)
    return seen.groupBy("user_id", "lau_id", "lau_name", "date").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).withColumn("dwell_minutes",
                 F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("last_seen")).cast("double") / 60e6)


DWELL_TIME_PER_USER_PER_AREA_SQL = "WITH " + _every_day(COMP_CTE) + ",\n" + FULL_CTE.replace(RAW_DAY_CTE + ",", "") + ",\n" \
    + INSIDE_CTE + """
SELECT e.user_id, l.lau_id, l.lau_name, e.date, min(e.timestamp) AS first_seen, max(e.timestamp) AS last_seen,
       date_diff('microsecond', min(e.timestamp), max(e.timestamp)) / 60e6 AS dwell_minutes
FROM comp e JOIN cell_lau l ON e.cell_id = l.cell_id
WHERE e.user_id IS NOT NULL AND e.date """ + _DAYS + """
GROUP BY 1, 2, 3, 4"""

COMMUTING_FLOWS_SQL = "WITH " + _every_day(FULL_CTE) + ",\n" + INSIDE_CTE + """,
presence AS (
    SELECT e.user_id, l.lau_id, l.lau_name,
           CASE WHEN hour(e.timestamp) BETWEEN 7 AND 19 THEN 'day' ELSE 'night' END AS period,
           count(DISTINCT e.date) AS dates
    FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id
    WHERE e.user_id IS NOT NULL AND e.date """ + _DAYS + """
    GROUP BY 1, 2, 3, 4
),
top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY dates DESC, lau_id) AS rn FROM presence
    ) WHERE rn = 1
)
SELECT h.lau_id AS home_lau_id, h.lau_name AS home_lau_name, w.lau_id AS work_lau_id, w.lau_name AS work_lau_name,
       count(*) AS user_count
FROM top h JOIN top w ON h.user_id = w.user_id AND h.period = 'night' AND w.period = 'day'
GROUP BY 1, 2, 3, 4"""
