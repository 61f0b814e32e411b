"""Where everybody is at each full hour, and counts that are safe to publish.

Counts of users seen overlap between areas. Here every user is in one place at a
time, so the counts of areas add up to the people present.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cellscope.functions.time import hour_bucket
from cellscope.layout import as_date
from cellscope.plans.mobility import FULL_DAYS_CTE
from cellscope.plans.movement import known_users
from cellscope.plans.sql_fragments import INSIDE_CTE


# A user is where their nearest event was, if it is at most this far from the hour.
REACH = dt.timedelta(hours=2)


def _midnight(day) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def users_at_full_hours(events: DataFrame, lookup: DataFrame, dates) -> DataFrame:
    """Each user's cell and area at every full hour of ``dates``: that of the nearest event, at most 2 hours away.

    Of equally near events the earliest counts, then the smallest cell_id. A cell
    in several areas counts for the smallest id. Only the first and the last event
    of a clock hour can be nearest to a full hour, so a busy device is reduced to
    two events an hour before anything is compared.
    """
    dates = sorted(map(as_date, dates))
    area = lookup.groupBy("cell_id").agg(F.min("lau_id").alias("lau_id"))
    seen = (known_users(events).where(F.col("date").isin(dates)).join(area, "cell_id")
            .select("user_id", hour_bucket("timestamp").alias("hour"), "timestamp", "cell_id", "lau_id").repartition("user_id", "hour"))
    per_hour = seen.groupBy("user_id", "hour", "timestamp").agg(F.min(F.struct("timestamp", "cell_id", "lau_id")).alias("event"))
    ends = per_hour.groupBy("user_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    at = lambda event, hours: F.struct(F.timestamp_add("HOUR", F.lit(hours), "hour").alias("time"), F.col(event).alias("event"))
    near = ends.select("user_id", F.inline(F.array(at("first", -2), at("first", -1), at("first", 0), at("last", 1), at("last", 2))))
    away = F.abs(F.timestamp_diff("MICROSECOND", F.col("time"), F.col("event.timestamp")))
    inside = (F.col("time") >= _midnight(dates[0])) & (F.col("time") < _midnight(dates[-1] + dt.timedelta(days=1)))
    later = F.col("event.timestamp") > F.col("time")     # with the distance this orders events as their times do
    place = F.struct("away", later.alias("later"), "event.cell_id", "event.lau_id")
    return (near.withColumn("away", away).where(inside & (F.col("away") <= REACH // dt.timedelta(microseconds=1)))
            .select("user_id", "time", place.alias("place")).groupBy("user_id", "time").agg(F.min("place").alias("nearest"))
            .select("time", "user_id", "nearest.cell_id", "nearest.lau_id"))


def present_population(events: DataFrame, lookup: DataFrame, areas: DataFrame, dates) -> DataFrame:
    """Users in every area at every full hour of consecutive ``dates``, empty areas included."""
    dates = sorted(map(as_date, dates))
    counts = users_at_full_hours(events, lookup, dates).groupBy("time", "lau_id").agg(F.count("*").alias("users"))
    last = _midnight(dates[-1]) + F.make_dt_interval(hours=F.lit(23))
    hours = F.explode(F.sequence(_midnight(dates[0]), last, F.make_dt_interval(hours=F.lit(1))))
    return (areas.select(hours.alias("time"), "lau_id", "lau_name").join(counts, ["time", "lau_id"], "left")
            .select("time", "lau_id", "lau_name", F.coalesce("users", F.lit(0)).alias("user_count")))


def merge_small_regions(counts: dict[str, int], neighbours: dict[str, set[str]], least: int) -> list[tuple[str, list[str], int]]:
    """Merge the smallest region with its smallest neighbour until none has fewer than ``least`` users.

    A region is named by its smallest area, which also decides ties. Without a
    neighbour it merges with the smallest other region. Returns name, areas and
    users of the regions; none if all together are too few.
    """
    if sum(counts.values()) < least:
        return []
    users, members = dict(counts), {name: [name] for name in counts}
    around = {name: {n for n in neighbours.get(name, ()) if n in counts and n != name} for name in counts}
    queue = [(n, name) for name, n in users.items()]
    heapq.heapify(queue)
    while queue and len(users) > 1:
        n, name = heapq.heappop(queue)
        if users.get(name) != n:
            continue
        if n >= least:
            break
        other = min(around[name] or users.keys() - {name}, key=lambda region: (users[region], region))
        keep, gone = min(name, other), max(name, other)
        users[keep] += users.pop(gone)
        members[keep] += members.pop(gone)
        for region in around.pop(gone):
            around[region].discard(gone)
            if region != keep:
                around[region].add(keep)
                around[keep].add(region)
        heapq.heappush(queue, (users[keep], keep))
    return [(name, sorted(members[name]), n) for name, n in users.items()]


def safe_population_regions(population: DataFrame, neighbours: DataFrame, least: int = 10) -> DataFrame:
    """Regions of at least ``least`` users for every time of ``population``; totals stay as they are.

    Each time is merged on its own, in one task that holds one row per area.
    """
    pairs = neighbours.select("lau_id", "neighbour_id")
    beside = pairs.union(pairs.select("neighbour_id", "lau_id")).groupBy("lau_id").agg(F.collect_set("neighbour_id").alias("beside"))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        around = {name: set(ids) for name, ids in zip(rows["lau_id"], rows["beside"]) if ids is not None}
        regions = merge_small_regions(dict(zip(rows["lau_id"], rows["user_count"])), around, least)
        return pd.DataFrame([(rows["time"].iloc[0], *region) for region in regions],
                            columns=["time", "region_id", "lau_ids", "user_count"])
    return population.select("time", "lau_id", "user_count").join(beside, "lau_id", "left").groupBy("time").applyInPandas(
        merge, "time timestamp_ntz, region_id string, lau_ids array<string>, user_count long")


# Plain-SQL statement of the population, comparing every event with every full hour near it.
PRESENT_POPULATION_SQL = "WITH " + FULL_DAYS_CTE + ",\n" + INSIDE_CTE + """,
places AS (SELECT cell_id, min(lau_id) AS lau_id FROM cell_lau GROUP BY 1),
sightings AS (
    SELECT lower(user_id) AS who, timestamp AS ts, cell_id, lau_id FROM full_events JOIN places USING (cell_id)
    WHERE user_id <> '' AND date BETWEEN DATE '2024-09-29' AND DATE '2024-10-02'
),
clock AS (SELECT range AS time FROM range(TIMESTAMP '2024-09-29', TIMESTAMP '2024-10-03', INTERVAL 1 HOUR)),
found AS (
    SELECT time, who, arg_min(lau_id, (abs(epoch_us(ts) - epoch_us(time)), ts, cell_id)) AS lau_id
    FROM sightings JOIN clock ON time BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR GROUP BY 1, 2
)
SELECT clock.time, a.lau_id, a.lau_name, count(who) AS user_count
FROM clock CROSS JOIN ee_areas a LEFT JOIN found ON found.time = clock.time AND found.lau_id = a.lau_id GROUP BY ALL"""
