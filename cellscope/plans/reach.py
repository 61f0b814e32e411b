"""Distinct users of any run of days, from daily bitmaps that add up.

Every user gets a number once. A day's result is one bit per user, area and date,
packed by Spark's bitmap aggregates: a few kilobytes for 32,768 users. The union
of such bitmaps counts each person once, whatever days and areas it spans, so a
new day is stored beside the others and no old event is read again.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window, functions as F

from cellscope.layout import as_date
from cellscope.operators.sizing import materialize
from cellscope.plans.movement import known_users
from cellscope.plans.sql_fragments import FULL_CTE, INSIDE_CTE
from cellscope.sources.releases import Releases

USER_NUMBERS, DAILY_USERS = "user_numbers", "daily_users"
# Users are numbered within this many groups at once; their numbers interleave without gaps of note.
GROUPS = 1024
_NUMBERS = "user_id string, number long"


def _new_numbers(users: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers from 1 for the users that have none yet."""
    group = F.pmod(F.xxhash64("user_id"), F.lit(GROUPS))
    taken = known.groupBy(F.pmod("number", F.lit(GROUPS)).alias("group")).agg(F.max("number").alias("last"))
    fresh = users.join(known, "user_id", "left_anti").withColumn("group", group)
    place = F.row_number().over(Window.partitionBy("group").orderBy("user_id"))
    return (fresh.withColumn("place", place).join(taken, "group", "left")
            .select("user_id", (F.coalesce("last", "group") + F.col("place") * GROUPS).alias("number")))


def add_day(releases: Releases, events: DataFrame, areas_of_cells: DataFrame, day) -> None:
    """Store who was seen where on each date of one day folder; a folder added again replaces its earlier result.

    ``areas_of_cells`` holds distinct cell_id, cntr_code and lau_id.
    """
    day = as_date(day)
    seen = materialize(known_users(events).join(areas_of_cells, "cell_id").select("user_id", "date", "cntr_code", "lau_id")
                       .distinct(), "seen")
    known = releases.read(USER_NUMBERS, _NUMBERS)
    # Numbers are never given up: those first given on this day stay when it is added again.
    earlier = known.where(F.col("load_day") == day).drop("load_day") if "load_day" in known.columns else known
    known = known.select("user_id", "number")
    fresh = materialize(_new_numbers(seen.select("user_id").distinct(), known), "numbers")
    number = F.col("number")
    daily = (seen.join(known.union(fresh), "user_id")
             .groupBy("date", "cntr_code", "lau_id", F.bitmap_bucket_number(number).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("users")))
    releases.publish([releases.write(earlier.select("user_id", "number").union(fresh), USER_NUMBERS, day),
                      releases.write(daily, DAILY_USERS, day)], keep_others=True)


def user_reach_by_period(daily: DataFrame, dates) -> DataFrame:
    """Distinct users per run of consecutive dates and per area, country and overall.

    Countries have no lau_id; all areas together have no cntr_code either.
    """
    dates = sorted(map(as_date, dates))
    periods = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date"))
                        for a, b in combinations_with_replacement(dates, 2)])
    none = F.lit(None).cast("string")
    regions = F.array(*[F.struct(country.alias("cntr_code"), area.alias("lau_id")) for country, area in (
        (F.col("cntr_code"), F.col("lau_id")), (F.col("cntr_code"), none), (none, none))])
    # Folders overlap in dates, so their bitmaps are joined per date and area before they are spread over periods.
    days = daily.groupBy("date", "cntr_code", "lau_id", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    spread = (days.select("date", "bucket", "users", F.inline(regions))
              .select("*", F.inline(F.filter(periods, lambda p: F.col("date").between(p["first_date"], p["last_date"])))))
    region = ["first_date", "last_date", "cntr_code", "lau_id"]
    return (spread.groupBy(*region, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
            .groupBy(*region).agg(F.sum("users").alias("user_count")))


# Plain-SQL recount of all events.
USER_REACH_BY_PERIOD_SQL = "WITH " + FULL_CTE.replace(
    "WHERE year = 2024 AND month = 10 AND day = 1",
    "WHERE make_date(year, month, day) BETWEEN DATE '2024-09-29' AND DATE '2024-10-02'") + ",\n" + INSIDE_CTE + """,
days AS (SELECT CAST(range AS DATE) AS d FROM range(TIMESTAMP '2024-09-29', TIMESTAMP '2024-10-03', INTERVAL 1 DAY)),
sightings AS (
    SELECT DISTINCT lower(user_id) AS who, date, cntr_code, gisco_id FROM full_events JOIN cell_areas_all USING (cell_id)
    WHERE user_id <> ''
)
SELECT a.d AS first_date, b.d AS last_date, cntr_code, gisco_id AS lau_id, count(DISTINCT who) AS user_count
FROM days a JOIN days b ON a.d <= b.d JOIN sightings ON date BETWEEN a.d AND b.d
GROUP BY a.d, b.d, ROLLUP (cntr_code, gisco_id)"""
