"""Runnable jobs over a landing folder.

Each function takes a session and the root of a landing folder laid out
as :meth:`cellscope.layout.RawFeeds.under` describes, and returns the
job's result as a lazy DataFrame. Defaults follow the library: landing
day 2024-10-01, country EE, day hours 7 to 19.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope import DEFAULT_COUNTRY, DEFAULT_DAY
from cellscope.layout import RawFeeds, as_date
from cellscope.operators import cell_mapping
from cellscope.operators.sizing import materialize
from cellscope.plans import (activity, approx, areas, borders, cell_audits, export, geography, grid, history, inputs, loads, mobility,
                             movement, presence, quality, reach, results, views)
from cellscope.session import new_run_dir
from cellscope.sources.releases import Releases
from cellscope.sources.warehouse import Warehouse


def _feeds(root: str) -> RawFeeds:
    return RawFeeds.under(root)


def events_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Compressed rows per clock hour of the landing day's folder (each group counts twice), by hour."""
    return activity.events_per_hour(inputs.compressed_day(spark, _feeds(root)))


def unique_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per clock hour of the compressed events, by hour."""
    return activity.unique_users_per_hour(inputs.compressed_day(spark, _feeds(root)))


def cell_count_per_user_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells per user and date of the compressed events."""
    return activity.cell_count_per_user_per_day(inputs.compressed_day(spark, _feeds(root)))


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the compressed-events table: twice its number of groups."""
    return activity.table_row_count(inputs.compressed_day(spark, _feeds(root)))


def events_per_hour_on_day(spark: SparkSession, root: str) -> DataFrame:
    """True event volume per clock hour of one date, from both feeds, by hour."""
    return activity.events_per_hour_on_day(inputs.full_day(spark, _feeds(root)), DEFAULT_DAY)


def unique_locations_per_user_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells per user and date of the full events, by user and date."""
    return activity.unique_locations_per_user_per_day(inputs.full_day(spark, _feeds(root)))


def user_location_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of users by their number of distinct cells over the full events."""
    return activity.user_location_distribution(inputs.full_day(spark, _feeds(root)))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and event rows per calendar date of the full events."""
    return activity.daily_active_users(inputs.full_day(spark, _feeds(root)))


def unique_users_per_cell_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and event rows per cell and clock hour: the finest population grain."""
    return activity.unique_users_per_cell_per_hour(inputs.full_day(spark, _feeds(root)))


def events_per_cell_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Event rows and distinct users per cell and date."""
    return activity.events_per_cell_per_day(inputs.full_day(spark, _feeds(root)))


def activity_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity profile: rows and distinct users by hour of day, labelled day or night."""
    return activity.activity_by_hour_of_day(inputs.full_day(spark, _feeds(root)))


def top_cells_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest cells of the landing day by event rows, with their distinct users."""
    return activity.top_cells_by_events(inputs.full_day(spark, _feeds(root)), DEFAULT_DAY, 10)


# Area queries -------------------------------------------------------------

def users_per_lau_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per EE municipality and date, from compressed events."""
    feeds = _feeds(root)
    return areas.users_per_lau_per_day(inputs.compressed_day(spark, feeds), inputs.area_lookup(spark, feeds))


def unique_users_per_lau_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per EE municipality and date, from full events, by date and area."""
    feeds = _feeds(root)
    return areas.unique_users_per_lau_per_day(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def unique_users_per_lau_on_day(spark: SparkSession, root: str) -> DataFrame:
    """EE municipalities ranked by distinct users on the landing day."""
    feeds = _feeds(root)
    return areas.unique_users_per_lau_on_day(inputs.compressed_day(spark, feeds), inputs.area_lookup(spark, feeds),
                                             DEFAULT_DAY)


def users_per_lau_day_night(spark: SparkSession, root: str) -> DataFrame:
    """Day (07-19) and night distinct users of every EE municipality on the landing day, zero-filled."""
    feeds = _feeds(root)
    return areas.users_per_lau_day_night(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds),
                                         inputs.areas(spark, feeds), DEFAULT_DAY)


def lau_population_map(spark: SparkSession, root: str) -> DataFrame:
    """EE boundaries with their distinct users on the landing day, areas with users only."""
    feeds = _feeds(root)
    counts = areas.unique_users_per_lau_on_day(inputs.compressed_day(spark, feeds),
                                               inputs.area_lookup(spark, feeds), DEFAULT_DAY)
    return areas.lau_population_map(geography.load_lau_frame(inputs.features(spark, feeds)), counts)


def events_with_area(spark: SparkSession, root: str) -> DataFrame:
    """Every full event with the EE municipality of its cell (NULL when none)."""
    feeds = _feeds(root)
    return areas.events_with_area(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def events_per_lau_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per EE municipality and clock hour."""
    feeds = _feeds(root)
    return areas.events_per_lau_per_hour(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def unique_users_per_lau_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per EE municipality and clock hour."""
    feeds = _feeds(root)
    return areas.unique_users_per_lau_per_hour(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def areas_per_user_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct EE municipalities each user was seen in per date."""
    feeds = _feeds(root)
    return areas.areas_per_user_per_day(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def users_per_country_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users seen in each boundary country per date."""
    feeds = _feeds(root)
    return areas.users_per_country_per_day(inputs.full_day(spark, feeds), inputs.country_lookup(spark, feeds))


def cells_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Distinct planned cells inside each EE municipality, zero included."""
    feeds = _feeds(root)
    return areas.cells_per_area(inputs.area_lookup(spark, feeds), inputs.areas(spark, feeds))


def areas_without_cells(spark: SparkSession, root: str) -> DataFrame:
    """EE municipalities that contain no planned cell."""
    feeds = _feeds(root)
    return areas.areas_without_cells(inputs.area_lookup(spark, feeds), inputs.areas(spark, feeds))


# Geography ----------------------------------------------------------------

def reproject_points(spark: SparkSession, root: str) -> DataFrame:
    """Every cell position with its EPSG:3035 coordinates."""
    return geography.reproject_points(inputs.cells(spark, _feeds(root)))


def read_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features with typed properties, parsed parts and part, ring and vertex counts."""
    return geography.read_geojson(inputs.features(spark, _feeds(root)))


def normalize_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Every boundary as a MultiPolygon."""
    return geography.normalize_boundaries(inputs.features(spark, _feeds(root)))


def cells_in_areas(spark: SparkSession, root: str) -> DataFrame:
    """Every (cell row, area) pair of any country where the area strictly contains the cell."""
    feeds = _feeds(root)
    return cell_mapping.cells_in_areas(inputs.cells(spark, feeds), inputs.features(spark, feeds), None) \
        .select("cell_id", "longitude", "latitude", "gisco_id", "cntr_code")


def cell_area_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (cell id, EE municipality) pairs: the lookup every area query joins."""
    return cell_mapping.cell_area_lookup(inputs.cell_mapping(spark, _feeds(root)))


def union_cell_files(spark: SparkSession, root: str) -> DataFrame:
    """The cell exports of the snapshot combined by column name."""
    return inputs.cells(spark, _feeds(root))


def lau_geometry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per area: parts, rings, vertices, bounding box and planar area."""
    return geography.lau_geometry_summary(inputs.features(spark, _feeds(root)))


def validate_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Per boundary feature: known type, parseable coordinates, closed and long-enough rings, id prefix."""
    return geography.validate_boundaries(inputs.features(spark, _feeds(root)))


def validate_cell_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per cell row: missing, impossible or zero position, expiry, padded and repeated ids."""
    return geography.validate_cell_plan(inputs.cells(spark, _feeds(root)), DEFAULT_DAY)


def cells_without_area(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows placed in no EE municipality, with the reason."""
    return geography.cells_without_area(inputs.cell_mapping(spark, _feeds(root)))


def cell_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Cell ids listed at two or more positions, each position with its EE municipality."""
    feeds = _feeds(root)
    return geography.cell_relocations(inputs.cells(spark, feeds), inputs.features(spark, feeds))




# Raw-feed checks ----------------------------------------------------------

def read_day(spark: SparkSession, root: str) -> DataFrame:
    """The binary feed's rows of the landing day's folder, chosen by folder."""
    return inputs.raw_day(spark, _feeds(root), DEFAULT_DAY)


def normalize_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct binary user ids with their lower-case hex text."""
    return quality.normalize_user_ids(inputs.raw_events(spark, _feeds(root)))


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per folder day and timestamp date, rows filed in a folder of another date."""
    return quality.late_events_report(inputs.raw_events(spark, _feeds(root)))


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return quality.duplicate_events_report(inputs.raw_events(spark, _feeds(root)))


def compression_ratio_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, compression groups and compressed rows per folder day."""
    return quality.compression_ratio_per_day(inputs.raw_events(spark, _feeds(root)))


def events_at_unknown_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cell ids seen in events but in no cell plan, with their traffic."""
    feeds = _feeds(root)
    return quality.events_at_unknown_cells(inputs.full_day(spark, feeds), inputs.cells(spark, feeds))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the passing rows of the day folder and write the others to a quarantine folder."""
    wh, run = _warehouse(spark)
    return loads.load_with_quarantine(wh, spark, _feeds(root), f"{run}/quarantine", DEFAULT_DAY)


# Load jobs ----------------------------------------------------------------

def _warehouse(spark: SparkSession, path: str | None = None) -> tuple[Warehouse, str]:
    """The warehouse at ``path``, or a new one in a fresh working folder; and that folder."""
    run = new_run_dir(spark, "cellscope-run")
    return Warehouse(spark, path or f"{run}/warehouse"), run


def compress_events(spark: SparkSession, root: str) -> DataFrame:
    """Compress the landing day's folder into a fresh compressed-events folder and read it back."""
    _, run = _warehouse(spark)
    return loads.compress_events_job(spark, _feeds(root), f"{run}/compressed_events", DEFAULT_DAY)


def map_cells_to_lau(spark: SparkSession, root: str) -> DataFrame:
    """Write the cell-to-EE-municipality mapping (no geometry) and read it back."""
    _, run = _warehouse(spark)
    return loads.map_cells_job(spark, _feeds(root), f"{run}/cells_with_lau")


def load_compressed_events(spark: SparkSession, root: str) -> DataFrame:
    """Compress the landing day, then truncate and refill the compressed-events table."""
    wh, run = _warehouse(spark)
    compressed = loads.compress_events_job(spark, _feeds(root), f"{run}/compressed_events", DEFAULT_DAY)
    return loads.load_compressed_events(wh, compressed)


def load_uncompressed_events(spark: SparkSession, root: str) -> DataFrame:
    """Replace the full-events table with every event of the landing day's folder."""
    wh, _ = _warehouse(spark)
    return loads.load_uncompressed_events(wh, spark, _feeds(root), DEFAULT_DAY)


def load_cell_plan(spark: SparkSession, root: str) -> DataFrame:
    """Replace the cell-plan table from the cell mapping."""
    wh, _ = _warehouse(spark)
    return loads.load_cell_plan(wh, inputs.cell_mapping(spark, _feeds(root)))


def load_lau(spark: SparkSession, root: str) -> DataFrame:
    """Replace the area table with the EE boundaries as multipolygons."""
    wh, _ = _warehouse(spark)
    return loads.load_lau(wh, inputs.features(spark, _feeds(root)))


def load_all(spark: SparkSession, root: str, warehouse: str | None = None, day: str = DEFAULT_DAY,
             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Refresh the whole warehouse from one day folder; one row per table with its row count."""
    wh, run = _warehouse(spark, warehouse)
    return loads.load_all(spark, _feeds(root), wh, f"{run}/stage", day, country)


def _releases(spark: SparkSession, path: str | None = None) -> Releases:
    """The published tables at ``path``, or new ones in a fresh working folder."""
    return Releases(spark, path or f"{new_run_dir(spark, 'cellscope-run')}/warehouse")


def refresh_warehouse_day(spark: SparkSession, root: str, warehouse: str | None = None, day: str | None = None,
                          country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Add one day folder (by default all event days in turn) to a stored warehouse; what each stored day holds."""
    releases = _releases(spark, warehouse)
    for folder in [day] if day else EVENT_DAYS:
        loads.refresh_day(spark, _feeds(root), releases, folder, country)
    return loads.stored_event_days(releases)


def store_view_results(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Compute the ten analytical results from a stored warehouse and store them; their sizes and totals.

    Without ``warehouse``, a new one is filled with all event days first.
    """
    releases = _releases(spark, warehouse)
    if warehouse is None:
        for folder in EVENT_DAYS:
            loads.refresh_day(spark, _feeds(root), releases, folder)
    return results.store_view_results(releases, EVENT_DAYS)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse and publish its ten views; one row per view with its row count."""
    wh, run = _warehouse(spark)
    loads.load_all(spark, _feeds(root), wh, f"{run}/stage")
    return views.view_row_counts(spark, views.register_views(wh))


EVENT_DAYS = ("2024-09-29", "2024-09-30", "2024-10-01", "2024-10-02")


def load_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Load the four event days into the full-events table, each day's folder once."""
    wh, _ = _warehouse(spark)
    return loads.load_event_days(wh, spark, _feeds(root), EVENT_DAYS)


def users_per_lau_day_night_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Day and night distinct users of every EE municipality for each event day, zero-filled."""
    feeds = _feeds(root)
    events = inputs.full_days(spark, feeds, EVENT_DAYS)
    return areas.users_per_lau_day_night_per_date(events, inputs.area_lookup(spark, feeds),
                                                  inputs.areas(spark, feeds), EVENT_DAYS)


# Approximate counts and export ---------------------------------------------

def approx_unique_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct users per clock hour."""
    return approx.approx_unique_users_per_hour(inputs.full_day(spark, _feeds(root)))


def approx_users_per_lau_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct users per EE municipality and date."""
    feeds = _feeds(root)
    return approx.approx_users_per_lau_per_day(inputs.full_day(spark, feeds), inputs.area_lookup(spark, feeds))


def approx_user_location_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of users by sketch-estimated distinct cells."""
    return approx.approx_user_location_distribution(inputs.full_day(spark, _feeds(root)))


def export_population_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Write the population map as one GeoJSON file and read its features back."""
    _, run = _warehouse(spark)
    population = lau_population_map(spark, root)
    path = export.write_geojson(population, f"{run}/export")
    return export.read_population_geojson(spark, path)


# Mobility indicators -------------------------------------------------------

def home_area_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's home municipality: the area seen on the most distinct nights."""
    feeds = _feeds(root)
    return mobility.home_area_per_user(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds))


def dwell_time_per_user_per_area(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting and the minutes between them per user, area and date."""
    feeds = _feeds(root)
    return mobility.dwell_time_per_user_per_area(inputs.compressed_days(spark, feeds, EVENT_DAYS),
                                                 inputs.area_lookup(spark, feeds))


def commuting_flows(spark: SparkSession, root: str) -> DataFrame:
    """Users per (home municipality, work municipality) pair."""
    feeds = _feeds(root)
    return mobility.commuting_flows(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds))


def area_transitions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Users seen in one EE municipality in a clock hour and in another, or the same, in the next."""
    feeds = _feeds(root)
    return movement.area_transitions_per_hour(inputs.binary_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds))


def area_stays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of each user's sightings in one EE municipality, over all event days."""
    feeds = _feeds(root)
    return movement.area_stays_per_user(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds))


def mobility_per_user_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distance travelled and radius of gyration per user and date, from cell positions inside EE areas."""
    feeds = _feeds(root)
    placed = cell_mapping.cells_in_areas(inputs.cells(spark, feeds), inputs.features(spark, feeds), DEFAULT_COUNTRY)
    return movement.mobility_per_user_per_day(inputs.full_days(spark, feeds, EVENT_DAYS), movement.cell_positions(placed))


def estimated_population_per_lau(spark: SparkSession, root: str) -> DataFrame:
    """People per EE municipality, date and period, users weighted by the residents of their home."""
    feeds = _feeds(root)
    residents = inputs.features(spark, feeds).where(F.col("cntr_code") == DEFAULT_COUNTRY) \
        .select(F.col("gisco_id").alias("lau_id"), "lau_name", "pop_2021")
    return movement.estimated_population_per_lau(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds),
                                                 residents, EVENT_DAYS)


def user_reach_by_period(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct users per area, country and overall for every run of event days, from stored daily results."""
    feeds, releases = _feeds(root), _releases(spark, warehouse)
    placed = cell_mapping.cells_in_areas(inputs.cells(spark, feeds), inputs.features(spark, feeds))
    areas_of_cells = materialize(placed.select("cell_id", "cntr_code", F.col("gisco_id").alias("lau_id")).distinct())
    dates = [as_date(day) for day in EVENT_DAYS]
    for folder in EVENT_DAYS:
        events = inputs.full_day(spark, feeds, folder).where(F.col("date").isin(dates))
        reach.add_day(releases, events, areas_of_cells, folder)
    return reach.user_reach_by_period(releases.read(reach.DAILY_USERS), dates)


def _all_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Every event of the event days' folders, whatever its time."""
    return reduce(DataFrame.unionByName, [inputs.full_day(spark, _feeds(root), day) for day in EVENT_DAYS])


def events_with_valid_area(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the position and EE municipality of its cell by the plan row valid on its date."""
    return history.events_with_valid_area(_all_event_days(spark, root), materialize(inputs.cell_mapping(spark, _feeds(root))))


def remove_cell_flips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sightings of the event days without flips to another cell and back within 5 minutes."""
    return history.remove_cell_flips(inputs.full_days(spark, _feeds(root), EVENT_DAYS))


def trips_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's trips between pauses of more than an hour: times, municipalities at both ends and length."""
    feeds = _feeds(root)
    placed = materialize(cell_mapping.cells_in_areas(inputs.cells(spark, feeds), inputs.features(spark, feeds), DEFAULT_COUNTRY))
    return history.trips_per_user(remove_cell_flips(spark, root), movement.cell_positions(placed),
                                  placed.groupBy("x", "y").agg(F.min("gisco_id").alias("lau_id")))


def present_population(spark: SparkSession, root: str) -> DataFrame:
    """Users in every EE municipality at every full hour of the event days, each in one place only."""
    feeds = _feeds(root)
    return presence.present_population(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.area_lookup(spark, feeds),
                                       inputs.areas(spark, feeds), EVENT_DAYS)


def safe_population_regions(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Population at every full hour of one day, in regions merged until each has at least 10 users."""
    population = present_population(spark, root).where(F.to_date("time") == F.lit(as_date(day)))
    return presence.safe_population_regions(population, lau_neighbours(spark, root))


def population_grid(spark: SparkSession, root: str, time: str = f"{DEFAULT_DAY} 12:00") -> DataFrame:
    """Users per 1 km grid square at one full hour, spread over the ground that their cell serves."""
    feeds = _feeds(root)
    features = inputs.features(spark, feeds)
    placed = materialize(cell_mapping.cells_in_areas(inputs.cells(spark, feeds), features, DEFAULT_COUNTRY), "placed-cells")
    lookup = placed.select("cell_id", F.col("gisco_id").alias("lau_id")).distinct()
    return grid.population_grid(inputs.full_days(spark, feeds, EVENT_DAYS), lookup, movement.cell_positions(placed),
                                cell_mapping.area_shapes(features), dt.datetime.fromisoformat(time))


def lau_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities that share a border, with its length in metres."""
    return borders.lau_neighbours(inputs.features(spark, _feeds(root)))


# Cell-plan audits ----------------------------------------------------------

def cell_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cells added, removed or moved between the current and the next snapshot of the cell plan."""
    return cell_audits.cell_plan_changes(inputs.cells(spark, _feeds(root)),
                                         inputs.cells(spark, RawFeeds.under(root, snapshot="_next")))


def longest_silence_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Every planned cell's longest time without events over the event days."""
    feeds = _feeds(root)
    return cell_audits.longest_silence_per_cell(inputs.full_days(spark, feeds, EVENT_DAYS), inputs.cells(spark, feeds),
                                                "2024-09-29", "2024-10-03")
