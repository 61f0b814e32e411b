"""Population and activity per municipality.

Events reach an area through the (cell_id, lau_id, lau_name) lookup: an
equi-join on exact cell-id text, so events at unknown or NULL cells drop
out, and a cell listed at two positions credits every area holding
either. The lookup is small next to the events: Spark broadcasts it while
its size allows, and otherwise splits the busiest cells' partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellscope import DEFAULT_DAY
from cellscope.functions.time import DAY_HOURS, day_period, hour_bucket
from cellscope.layout import as_date
from cellscope.plans.sql_fragments import COMP_CTE, FULL_CTE, INSIDE_CTE, PARSED_FEATURES_CTE, RAW_DAY_CTE


def _on_day(events: DataFrame, day) -> DataFrame:
    return events.where(F.col("date") == F.lit(as_date(day)))


def with_area(events: DataFrame, lookup: DataFrame, how: str = "inner", columns=None) -> DataFrame:
    """Events joined to the area lookup on exact cell-id text.

    ``columns`` limits the lookup columns brought in (default: all).
    """
    if columns is not None:
        lookup = lookup.select("cell_id", *columns)
    return events.join(lookup, "cell_id", how)


def users_per_lau_per_day(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct users per area and date (areas with events only)."""
    return with_area(events, lookup).groupBy("lau_id", "lau_name", "date") \
        .agg(F.count_distinct("user_id").alias("user_count"))


def unique_users_per_lau_per_day(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """As :func:`users_per_lau_per_day`, ordered by date, then area."""
    return users_per_lau_per_day(full, lookup) \
        .orderBy(F.col("date").asc_nulls_last(), F.col("lau_id").asc_nulls_last())


def unique_users_per_lau_on_day(comp: DataFrame, lookup: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Areas ranked by distinct users on one date, largest first, no limit."""
    return with_area(_on_day(comp, day), lookup).groupBy("lau_id", "lau_name") \
        .agg(F.count_distinct("user_id").alias("user_count")) \
        .orderBy(F.desc("user_count"), F.asc("lau_id"))


def users_per_lau_day_night(full: DataFrame, lookup: DataFrame, areas: DataFrame, day=DEFAULT_DAY,
                            day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Day and night distinct users of every area on one date, zero-filled.

    ``areas`` lists every area to report (lau_id, lau_name). Day is the
    inclusive hour range ``day_hours``; night is the rest of the same
    date. A user counts in every area and period seen, so the counts are
    not population totals. Events are scanned once: the period is a
    grouping key, pivoted into two columns.
    """
    periods = with_area(_on_day(full, day).select("user_id", "cell_id", "timestamp"), lookup,
                        columns=("lau_id",)) \
        .groupBy("lau_id", day_period("timestamp", day_hours).alias("period")) \
        .agg(F.count_distinct("user_id").alias("users"))
    pivoted = periods.groupBy("lau_id").agg(
        F.sum(F.when(F.col("period") == "day", F.col("users"))).alias("day_users"),
        F.sum(F.when(F.col("period") == "night", F.col("users"))).alias("night_users"))
    return areas.select("lau_id", "lau_name").join(pivoted, "lau_id", "left").select(
        "lau_id", "lau_name",
        F.coalesce("day_users", F.lit(0)).cast("bigint").alias("day_users"),
        F.coalesce("night_users", F.lit(0)).cast("bigint").alias("night_users"))


def users_per_lau_day_night_per_date(events: DataFrame, lookup: DataFrame, areas: DataFrame, dates,
                                     day_hours: tuple[int, int] = DAY_HOURS) -> DataFrame:
    """Day and night distinct users of every area for every date in ``dates``.

    Events dated outside ``dates`` are ignored; every (date, area) pair is
    reported, zero-filled: each area row is repeated once per date.
    """
    dates = sorted(as_date(d) for d in dates)
    kept = events.where(F.col("date").isin(dates)).select("user_id", "cell_id", "timestamp", "date")
    periods = with_area(kept, lookup, columns=("lau_id",)) \
        .groupBy("date", "lau_id", day_period("timestamp", day_hours).alias("period")) \
        .agg(F.count_distinct("user_id").alias("users"))
    pivoted = periods.groupBy("date", "lau_id").agg(
        F.sum(F.when(F.col("period") == "day", F.col("users"))).alias("day_users"),
        F.sum(F.when(F.col("period") == "night", F.col("users"))).alias("night_users"))
    grid = areas.select("lau_id", "lau_name", F.explode(F.array(*[F.lit(d) for d in dates])).alias("date"))
    return grid.join(pivoted, ["date", "lau_id"], "left").select(
        "date", "lau_id", "lau_name",
        F.coalesce("day_users", F.lit(0)).cast("bigint").alias("day_users"),
        F.coalesce("night_users", F.lit(0)).cast("bigint").alias("night_users"))


def lau_population_map(lau: DataFrame, users_on_day: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Boundaries with their distinct-user count on one day.

    ``lau`` is the area table (lau_id, country_code, lau_name, geometry)
    and ``users_on_day`` the result of :func:`unique_users_per_lau_on_day`.
    Missing counts are 0; with ``drop_empty`` only areas with users stay.
    The count covers the whole day, not only day hours.
    """
    counts = users_on_day.select("lau_id", "user_count")
    out = lau.join(counts, "lau_id", "left").select(
        "lau_id", "country_code", "lau_name", "geometry",
        F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"))
    return out.where(F.col("user_count") > 0) if drop_empty else out


def events_with_area(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every event with the area of its cell; unplaced events kept once with NULL area."""
    return with_area(full, lookup, "left").select("user_id", "cell_id", "timestamp", "date", "lau_id", "lau_name")


def events_per_lau_per_hour(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """Joined event rows per area and clock hour."""
    return with_area(full, lookup).groupBy("lau_id", "lau_name", hour_bucket("timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("event_count")).select("lau_id", "lau_name", "hour", "event_count")


def unique_users_per_lau_per_hour(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct users per area and clock hour."""
    return with_area(full, lookup).groupBy("lau_id", "lau_name", hour_bucket("timestamp").alias("hour")) \
        .agg(F.count_distinct("user_id").alias("user_count")).select("lau_id", "lau_name", "hour", "user_count")


def areas_per_user_per_day(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct areas each user was seen in per date."""
    return with_area(full, lookup).groupBy("user_id", "date") \
        .agg(F.count_distinct("lau_id").alias("area_count"))


def users_per_country_per_day(full: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Distinct users seen in each country's areas per date.

    ``country_lookup`` holds distinct (cell_id, cntr_code) pairs over all
    boundary countries.
    """
    return with_area(full, country_lookup).groupBy("cntr_code", "date") \
        .agg(F.count_distinct("user_id").alias("user_count"))


def cells_per_area(lookup: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct planned cells inside each area, zero included."""
    counts = lookup.groupBy("lau_id").agg(F.count_distinct("cell_id").alias("cell_count"))
    return areas.select("lau_id", "lau_name").join(counts, "lau_id", "left").select(
        "lau_id", "lau_name", F.coalesce("cell_count", F.lit(0)).cast("bigint").alias("cell_count"))


def areas_without_cells(lookup: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas that contain no planned cell at all."""
    return areas.select("lau_id", "lau_name").join(lookup.select("lau_id"), "lau_id", "left_anti")


# Plain-SQL statements of the area queries over the raw feeds.
_AREA_BASE = "WITH " + COMP_CTE + ",\n" + FULL_CTE.replace(RAW_DAY_CTE + ",", "") + ",\n" + INSIDE_CTE

USERS_PER_LAU_PER_DAY_SQL = _AREA_BASE + """
SELECT l.lau_id, l.lau_name, e.date, count(DISTINCT e.user_id) AS user_count
FROM comp e JOIN cell_lau l ON e.cell_id = l.cell_id GROUP BY 1, 2, 3"""

UNIQUE_USERS_PER_LAU_PER_DAY_SQL = _AREA_BASE + """
SELECT l.lau_id, l.lau_name, e.date, count(DISTINCT e.user_id) AS user_count
FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id GROUP BY 1, 2, 3
ORDER BY 3 NULLS LAST, 1 NULLS LAST"""

UNIQUE_USERS_PER_LAU_ON_DAY_SQL = _AREA_BASE + """
SELECT l.lau_id, l.lau_name, count(DISTINCT e.user_id) AS user_count
FROM comp e JOIN cell_lau l ON e.cell_id = l.cell_id WHERE e.date = DATE '2024-10-01'
GROUP BY 1, 2 ORDER BY 3 DESC, 1"""

USERS_PER_LAU_DAY_NIGHT_SQL = _AREA_BASE + """
SELECT ee_areas.lau_id, any_value(ee_areas.lau_name) AS lau_name,
       count(DISTINCT seen.user_id) FILTER (seen.hour BETWEEN 7 AND 19) AS day_users,
       count(DISTINCT seen.user_id) FILTER (seen.hour NOT BETWEEN 7 AND 19) AS night_users
FROM ee_areas LEFT JOIN (
    SELECT lau_id, user_id, hour(timestamp) AS hour FROM full_events JOIN cell_lau USING (cell_id)
    WHERE date = DATE '2024-10-01'
) seen USING (lau_id)
GROUP BY ee_areas.lau_id"""

EVENTS_WITH_AREA_SQL = _AREA_BASE + """
SELECT e.user_id, e.cell_id, e.timestamp, e.date, l.lau_id, l.lau_name
FROM full_events e LEFT JOIN cell_lau l ON e.cell_id = l.cell_id"""

EVENTS_PER_LAU_PER_HOUR_SQL = _AREA_BASE + """
SELECT l.lau_id, l.lau_name, date_trunc('hour', e.timestamp) AS hour, count(*) AS event_count
FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id GROUP BY 1, 2, 3"""

UNIQUE_USERS_PER_LAU_PER_HOUR_SQL = _AREA_BASE + """
SELECT l.lau_id, l.lau_name, date_trunc('hour', e.timestamp) AS hour, count(DISTINCT e.user_id) AS user_count
FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id GROUP BY 1, 2, 3"""

AREAS_PER_USER_PER_DAY_SQL = _AREA_BASE + """
SELECT e.user_id, e.date, count(DISTINCT l.lau_id) AS area_count
FROM full_events e JOIN cell_lau l ON e.cell_id = l.cell_id GROUP BY 1, 2"""

USERS_PER_COUNTRY_PER_DAY_SQL = _AREA_BASE + """
SELECT c.cntr_code, e.date, count(DISTINCT e.user_id) AS user_count
FROM full_events e JOIN (SELECT DISTINCT cell_id, cntr_code FROM cell_areas_all) c ON e.cell_id = c.cell_id
GROUP BY 1, 2"""

CELLS_PER_AREA_SQL = _AREA_BASE + """
SELECT a.lau_id, a.lau_name, count(DISTINCT l.cell_id) AS cell_count
FROM ee_areas a LEFT JOIN cell_lau l ON l.lau_id = a.lau_id GROUP BY 1, 2"""

AREAS_WITHOUT_CELLS_SQL = _AREA_BASE + """
SELECT a.lau_id, a.lau_name FROM ee_areas a WHERE a.lau_id NOT IN (SELECT lau_id FROM cell_lau)"""

LAU_POPULATION_MAP_SQL = _AREA_BASE + ",\n" + PARSED_FEATURES_CTE + """,
counts AS (
    SELECT l.lau_id, count(DISTINCT e.user_id) AS user_count
    FROM comp e JOIN cell_lau l ON e.cell_id = l.cell_id WHERE e.date = DATE '2024-10-01' GROUP BY 1
)
SELECT p.gisco_id AS lau_id, p.cntr_code AS country_code, p.lau_name, p.parts AS geometry,
       coalesce(c.user_count, 0) AS user_count
FROM parsed p LEFT JOIN counts c ON c.lau_id = p.gisco_id
WHERE p.cntr_code = 'EE' AND coalesce(c.user_count, 0) > 0"""
