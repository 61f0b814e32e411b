"""The ten analytical results, computed once from the stored warehouse and stored beside it.

Dashboards read the stored results; neither raw folders nor events are read again
for them. All results change in one switch, like the tables they come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cellscope.layout import as_date
from cellscope.operators.cell_mapping import cell_area_lookup
from cellscope.plans import activity, areas
from cellscope.sources.releases import Releases
from cellscope.sources.warehouse import CELL_MAPPING, COMPRESSED_EVENTS, FULL_EVENTS, LAU, LOAD_DAY


def view_results(releases: Releases, days) -> dict[str, dict]:
    """Every result by name, and by day where it is about one day (None otherwise)."""
    compressed, full = (releases.read(name).drop(LOAD_DAY) for name in (COMPRESSED_EVENTS, FULL_EVENTS))
    lookup = cell_area_lookup(releases.read(CELL_MAPPING))
    lau = releases.read(LAU).select("lau_id", "lau_name")
    days = [as_date(day) for day in days]
    return {
        "events_per_hour": {None: activity.events_per_hour(compressed)},
        "unique_users_per_hour": {None: activity.unique_users_per_hour(compressed)},
        "cell_count_per_user_per_day": {None: activity.cell_count_per_user_per_day(compressed)},
        "users_per_lau_per_day": {None: areas.users_per_lau_per_day(compressed, lookup)},
        "unique_users_per_lau_on_day": {d: areas.unique_users_per_lau_on_day(compressed, lookup, d) for d in days},
        "events_per_hour_on_day": {d: activity.events_per_hour_on_day(full, d) for d in days},
        "unique_locations_per_user_per_day": {None: activity.unique_locations_per_user_per_day(full)},
        "unique_users_per_lau_per_day": {None: areas.unique_users_per_lau_per_day(full, lookup)},
        "user_location_distribution": {None: activity.user_location_distribution(full)},
        "users_per_lau_day_night": {d: areas.users_per_lau_day_night(full, lookup, lau, d) for d in days},
    }


def store_view_results(releases: Releases, days) -> DataFrame:
    """Store all results in place of earlier ones; per result and day, its stored rows and the sum of its last column."""
    results = view_results(releases, days)
    releases.publish([releases.write(frame, name, day) for name, by_day in results.items() for day, frame in by_day.items()],
                     keep_others=True)
    totals = []
    for name, by_day in results.items():
        stored = releases.read(name)
        day = F.col(LOAD_DAY) if None not in by_day else F.lit(None).cast("date")
        last = next(iter(by_day.values())).columns[-1]
        totals.append(stored.groupBy(F.lit(name).alias("query_name"), day.alias("day"))
                      .agg(F.count("*").alias("row_count"), F.sum(last).cast("long").alias("total")))
    stored = releases.current().where(F.col("table_name").isin(list(results))).select(
        F.col("table_name").alias("query_name"), F.col("load_day").alias("day"))
    found = reduce(DataFrame.union, totals).withColumnRenamed("query_name", "name").withColumnRenamed("day", "of_day")
    return stored.join(found, (F.col("query_name") == F.col("name")) & F.col("day").eqNullSafe(F.col("of_day")), "left").select(
        "query_name", "day", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("total", F.lit(0)).alias("total"))
