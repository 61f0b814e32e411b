"""Publishing the warehouse and its ten analytical views for ad-hoc SQL.

The views are session views defined by the DataFrame plans of this
package, so ``spark.sql("SELECT * FROM view_users_per_lau_day_night")``
runs the same optimised plan as the function call. The area views place cells by
the mapping that is stored with every cell plan, so they need no spatial join and
know the cells of later loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellscope import DEFAULT_DAY
from cellscope.layout import as_date
from cellscope.operators.cell_mapping import cell_area_lookup
from cellscope.plans import activity, areas
from cellscope.sources.warehouse import CELL_MAPPING, CELL_PLAN, COMPRESSED_EVENTS, FULL_EVENTS, LAU, Warehouse, events_view

CELL_LAU_VIEW = "cell_lau"


def view_names(day=DEFAULT_DAY) -> list[str]:
    """Names of the ten analytical views; two carry their day in the name."""
    d = as_date(day).strftime("%Y_%m_%d")
    return ["agg_events_per_hour", "agg_unique_users_per_hour", "agg_cell_count_per_user_per_day",
            "agg_users_per_lau_per_day", f"events_per_hour_{d}", "unique_locations_per_user_per_day",
            f"unique_users_per_lau_{d}", "unique_users_per_lau_per_day", "user_location_distribution",
            "view_users_per_lau_day_night"]


def register_views(wh: Warehouse, day=DEFAULT_DAY) -> list[str]:
    """Register the four tables and the ten views; return the view names."""
    comp = events_view(wh.register(COMPRESSED_EVENTS))
    full = events_view(wh.register(FULL_EVENTS))
    wh.register(CELL_PLAN)
    lau = wh.register(LAU)
    lookup = cell_area_lookup(wh.register(CELL_MAPPING))
    lookup.createOrReplaceTempView(CELL_LAU_VIEW)
    frames = [
        activity.events_per_hour(comp),
        activity.unique_users_per_hour(comp),
        activity.cell_count_per_user_per_day(comp),
        areas.users_per_lau_per_day(comp, lookup),
        activity.events_per_hour_on_day(full, day),
        activity.unique_locations_per_user_per_day(full),
        areas.unique_users_per_lau_on_day(comp, lookup, day),
        areas.unique_users_per_lau_per_day(full, lookup),
        activity.user_location_distribution(full),
        areas.users_per_lau_day_night(full, lookup, lau.select("lau_id", "lau_name"), day),
    ]
    names = view_names(day)
    for name, frame in zip(names, frames):
        frame.createOrReplaceTempView(name)
    return names


def view_row_counts(spark, names: list[str]) -> DataFrame:
    """One row per view with its row count, each read back through SQL."""
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
