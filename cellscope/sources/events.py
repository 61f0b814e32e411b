"""Raw event feeds.

The binary feed lands as Parquet under day folders (year, month, day);
the text feed carries hex ids, numeric cell ids and times as text. Both
are read with Spark's Parquet reader so that filters on the folder
columns prune folders (or row groups) and only the needed columns are
read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType

from cellscope.layout import RawFeeds, as_date
from cellscope.sources.files import read_by_schema

FOLDER_COLUMNS = ("year", "month", "day")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Every row of an event feed, with folder columns when it has them.

    A folder tree is read through partition discovery, taking only
    ``*.parquet`` files so that stray files in a day folder are ignored.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def has_folder_columns(df: DataFrame) -> bool:
    return all(c in df.columns for c in FOLDER_COLUMNS)


def folder_filter(day) -> F.Column:
    """Predicate selecting one day folder by its year, month and day."""
    d = as_date(day)
    return (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)


def read_day(events: DataFrame, day) -> DataFrame:
    """The rows of one day folder, chosen by folder and not by timestamp.

    Late rows filed in this folder are included; this day's rows filed in
    the next folder are not.
    """
    return events.where(folder_filter(day))


def folder_date() -> F.Column:
    """The day folder of a row as a DATE."""
    return F.make_date("year", "month", "day")


def read_feed_folder(spark: SparkSession, folder: str, binary: bool) -> DataFrame | None:
    """The rows of one feed in a day folder that both feeds share, or None when it has no file there.

    The feeds are told apart by the type of their user ids. Columns that only
    some files have are NULL for the others.
    """
    own = [df for df in read_by_schema(spark, folder) if isinstance(df.schema["user_id"].dataType, BinaryType) == binary]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), own).drop("_file") if own else None


def read_binary_day(spark: SparkSession, feeds: RawFeeds, day) -> DataFrame:
    """The binary feed's rows landed in the folder of ``day``, folder columns included."""
    if not feeds.mixed_day_folders:
        return read_day(read_events(spark, feeds.events), day)
    rows = read_feed_folder(spark, feeds.day_folder(day), binary=True)
    if rows is None:
        rows = spark.createDataFrame([], "user_id binary, cell_id string, timestamp timestamp_ntz")
    return rows.withColumns({name: F.lit(getattr(as_date(day), name)) for name in FOLDER_COLUMNS})


def read_text_day(spark: SparkSession, feeds: RawFeeds, day) -> DataFrame | None:
    """The text feed's rows landed in the folder of ``day``, or None.

    A text feed with folder columns is filtered like the binary feed; one
    without them is a single file landed in ``feeds.text_feed_day``.
    """
    if feeds.mixed_day_folders:
        return read_feed_folder(spark, feeds.day_folder(day), binary=False)
    if not feeds.events_text:
        return None
    text = read_events(spark, feeds.events_text)
    if has_folder_columns(text):
        return read_day(text, day)
    if as_date(day) == feeds.text_feed_day:
        return text
    return None


def read_day_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every event file of one day folder, whatever its column types, normalised.

    Files of the binary and the text feed may share the folder; each group
    of files with one schema is normalised by its own types, then all are
    combined. Rows are never dropped.
    """
    from cellscope.operators.normalize import normalize_events, union_feeds

    frames = [normalize_events(df.drop(*[c for c in (*FOLDER_COLUMNS, "_file") if c in df.columns]))
              for df in read_by_schema(spark, folder)]
    return union_feeds(frames)
