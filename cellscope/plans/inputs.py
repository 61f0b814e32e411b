"""The warehouse inputs of the queries, built from raw feeds.

A deployed warehouse reads its loaded tables; these builders give the
same rows straight from the landing folder, so a query can run before or
without a load. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope import DEFAULT_COUNTRY, DEFAULT_DAY
from cellscope.layout import RawFeeds, as_date
from cellscope.operators.cell_mapping import cell_area_lookup, map_cells_to_lau
from cellscope.operators.compress import compress_events
from cellscope.operators.normalize import normalize_events, union_feeds
from cellscope.operators.sizing import materialize
from cellscope.sources.boundaries import read_features
from cellscope.sources.cells import read_cell_files
from cellscope.sources.events import read_binary_day, read_day_folder, read_events, read_text_day


def raw_events(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """Every row of the binary feed, folder columns included."""
    return read_events(spark, feeds.events)


def raw_day(spark: SparkSession, feeds: RawFeeds, day=DEFAULT_DAY) -> DataFrame:
    """The binary feed's rows of one day folder."""
    return read_binary_day(spark, feeds, day)


def compressed_day(spark: SparkSession, feeds: RawFeeds, day=DEFAULT_DAY) -> DataFrame:
    """The compressed-events rows of one day folder, normalised."""
    return normalize_events(compress_events(raw_day(spark, feeds, day).select("user_id", "cell_id", "timestamp")))


def full_day(spark: SparkSession, feeds: RawFeeds, day=DEFAULT_DAY) -> DataFrame:
    """Every event of one day folder from both feeds, normalised."""
    if feeds.mixed_day_folders:
        return read_day_folder(spark, feeds.day_folder(day))
    binary = normalize_events(raw_day(spark, feeds, day))
    text = read_text_day(spark, feeds, day)
    return union_feeds([binary, normalize_events(text) if text is not None else None])


def full_days(spark: SparkSession, feeds: RawFeeds, days) -> DataFrame:
    """Events of several day folders dated on one of those days, whichever folder they landed in.

    Clock resets and other far-off times are left out.
    """
    folders = reduce(DataFrame.unionByName, [full_day(spark, feeds, d) for d in days])
    return folders.where(F.col("date").isin([as_date(d) for d in days]))


def binary_days(spark: SparkSession, feeds: RawFeeds, days) -> DataFrame:
    """The binary feed's rows of several day folders, normalised, whatever their times."""
    return reduce(DataFrame.unionByName, [normalize_events(raw_day(spark, feeds, d)) for d in days])


def compressed_days(spark: SparkSession, feeds: RawFeeds, days) -> DataFrame:
    """Compressed events of several day folders taken together, dated on one of those days."""
    raw = reduce(DataFrame.unionByName, [raw_day(spark, feeds, d).select("user_id", "cell_id", "timestamp") for d in days])
    return normalize_events(compress_events(raw)).where(F.col("date").isin([as_date(d) for d in days]))


def cells(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """The union of the cell exports of the snapshot."""
    return read_cell_files(spark, feeds.cell_files)


def features(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """The boundary feature table."""
    return read_features(spark, feeds.boundaries)


def cell_mapping(spark: SparkSession, feeds: RawFeeds, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The cell-to-area mapping for one country."""
    return map_cells_to_lau(cells(spark, feeds), features(spark, feeds), country)


def area_lookup(spark: SparkSession, feeds: RawFeeds, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The (cell_id, lau_id, lau_name) lookup, computed once per job and written as a table.
    """
    return materialize(cell_area_lookup(cell_mapping(spark, feeds, country)))


def country_lookup(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """Distinct (cell_id, cntr_code) pairs over every boundary country."""
    from cellscope.operators.cell_mapping import cells_in_areas

    pairs = cells_in_areas(cells(spark, feeds), features(spark, feeds), None).select("cell_id", "cntr_code").distinct()
    return materialize(pairs)


def areas(spark: SparkSession, feeds: RawFeeds, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """lau_id and lau_name of every area of one country (no geometry)."""
    return features(spark, feeds).where(F.col("cntr_code") == country) \
        .select(F.col("gisco_id").alias("lau_id"), "lau_name")
