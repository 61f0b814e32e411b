"""Load jobs: raw folders to the compressed folder, the cell mapping and the four tables.

Every job overwrites its target, so rerunning a job, or the whole chain,
leaves exactly the rows of one clean run. Writes use Spark's commit
protocol: files of an attempt stay hidden until the job commits, and a
rerun's overwrite clears what a stopped attempt left behind.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope import DEFAULT_COUNTRY, DEFAULT_DAY
from cellscope.layout import RawFeeds, as_date
from cellscope.operators.cell_mapping import map_cells_to_lau
from cellscope.operators.compress import compress_events
from cellscope.operators.normalize import normalize_events
from cellscope.operators.sizing import materialize
from cellscope.plans import geography, inputs, quality
from cellscope.plans.sql_fragments import COMP_CTE, FULL_CTE, INSIDE_CTE
from cellscope.sources.events import read_text_day
from cellscope.sources.releases import Load, Releases
from cellscope.sources.warehouse import (CELL_MAPPING, CELL_PLAN, COMPRESSED_EVENTS, COMPRESSED_SCHEMA, FULL_EVENTS, LAU,
                                         LOAD_BATCH, LOAD_DAY, WHOLE_DAY, Warehouse, events_view)


def compress_events_job(spark: SparkSession, feeds: RawFeeds, out_path: str, day=DEFAULT_DAY) -> DataFrame:
    """Compress one day folder and overwrite the compressed-events folder; return what was written."""
    raw = inputs.raw_day(spark, feeds, day).select("user_id", "cell_id", "timestamp")
    compress_events(raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def map_cells_job(spark: SparkSession, feeds: RawFeeds, out_path: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Write the cell-to-area mapping (no geometry) and return it."""
    mapping = map_cells_to_lau(inputs.cells(spark, feeds), inputs.features(spark, feeds), country)
    mapping.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def load_compressed_events(wh: Warehouse, compressed: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Normalise the compressed rows of one folder and truncate-and-refill the compressed-events table."""
    rows = normalize_events(compressed).withColumn(LOAD_DAY, F.lit(as_date(day)))
    return events_view(wh.refill(rows, COMPRESSED_EVENTS, COMPRESSED_SCHEMA, partition_by=(LOAD_DAY,)))


def full_events_rows(spark: SparkSession, feeds: RawFeeds, day=DEFAULT_DAY) -> DataFrame:
    """The normalised rows of one folder, tagged with the folder they were loaded from."""
    return inputs.full_day(spark, feeds, day).withColumn(LOAD_DAY, F.lit(as_date(day))).withColumn(LOAD_BATCH, F.lit(WHOLE_DAY))


def load_uncompressed_events(wh: Warehouse, spark: SparkSession, feeds: RawFeeds, day=DEFAULT_DAY) -> DataFrame:
    """Replace the full-events table with every event of one day folder, both feeds."""
    return events_view(wh.replace(full_events_rows(spark, feeds, day), FULL_EVENTS, partition_by=(LOAD_DAY, LOAD_BATCH)))


def load_event_days(wh: Warehouse, spark: SparkSession, feeds: RawFeeds, days) -> DataFrame:
    """Load day folders in order: the first replaces the table, later ones replace only their day.

    Rows belong to the folder they came from, so reloading a day replaces
    exactly that folder's rows and never doubles them.
    """
    days = [as_date(d) for d in days]
    for i, day in enumerate(days):
        rows = full_events_rows(spark, feeds, day)
        if i == 0:
            wh.replace(rows, FULL_EVENTS, partition_by=(LOAD_DAY, LOAD_BATCH))
        else:
            wh.replace_partition(rows, FULL_EVENTS, LOAD_DAY, day.isoformat(), (LOAD_BATCH,))
    return events_view(wh.read(FULL_EVENTS, rows.schema))


def load_with_quarantine(wh: Warehouse, spark: SparkSession, feeds: RawFeeds, quarantine_path: str,
                         day=DEFAULT_DAY) -> DataFrame:
    """Load only the rows that pass the checks; write the others to a quarantine folder.

    The tagged rows are written once to the shared working folder, so both
    writes read the same rows without parsing the feeds twice. Returns the
    quarantine folder as read back.
    """
    tagged = materialize(quality.tagged_feeds(inputs.raw_day(spark, feeds, day), read_text_day(spark, feeds, day)),
                         "tagged-events")
    good = tagged.where(F.col("reason").isNull()).select("user_id", "cell_id", "timestamp", "date") \
        .withColumn(LOAD_DAY, F.lit(as_date(day))).withColumn(LOAD_BATCH, F.lit(WHOLE_DAY))
    wh.replace(good, FULL_EVENTS, partition_by=(LOAD_DAY, LOAD_BATCH))
    tagged.where(F.col("reason").isNotNull()).select("source", "user_id", "cell_id", "raw_timestamp", "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def cell_plan_rows(mapping: DataFrame) -> DataFrame:
    """Cell-plan table rows from a cell mapping: id, position and end-of-validity date."""
    return mapping.select("cell_id", "latitude", "longitude", F.to_date("valid_date_end").alias("date"))


def load_cell_plan(wh: Warehouse, mapping: DataFrame) -> DataFrame:
    """Replace the cell-plan table from the cell mapping; area fields are dropped.

    The mapping is stored too, so that area queries over the warehouse find
    every planned cell without a spatial join.
    """
    stored = wh.replace(mapping, CELL_MAPPING)
    return wh.replace(cell_plan_rows(stored), CELL_PLAN)


def load_lau(wh: Warehouse, features: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Replace the area table with one country's boundaries as multipolygons."""
    return wh.replace(geography.load_lau_frame(features, country), LAU)


def load_all(spark: SparkSession, feeds: RawFeeds, wh: Warehouse, stage_root: str, day=DEFAULT_DAY,
             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Refresh the warehouse: compress, map cells, then load the four tables.

    Returns one row per table with its row count.
    """
    stage_root = stage_root.rstrip("/")
    compressed = compress_events_job(spark, feeds, f"{stage_root}/compressed_events", day)
    mapping = map_cells_job(spark, feeds, f"{stage_root}/cells_with_lau", country)
    load_compressed_events(wh, compressed, day)
    load_uncompressed_events(wh, spark, feeds, day)
    load_cell_plan(wh, mapping)
    load_lau(wh, inputs.features(spark, feeds), country)
    counts = [wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
              for name in (COMPRESSED_EVENTS, FULL_EVENTS, CELL_PLAN, LAU)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def written_tables(spark: SparkSession, feeds: RawFeeds, releases: Releases, day=DEFAULT_DAY,
                   country: str = DEFAULT_COUNTRY) -> Iterator[Load]:
    """Write the warehouse tables of one day folder and one cell plan, one after another, without showing them.

    The cell-to-area mapping is written first; the cell plan is made from it.
    """
    day = as_date(day)
    yield releases.write(inputs.full_day(spark, feeds, day), FULL_EVENTS, day)
    yield releases.write(inputs.compressed_day(spark, feeds, day), COMPRESSED_EVENTS, day)
    mapping = materialize(inputs.cell_mapping(spark, feeds, country), "cell-mapping")
    yield releases.write(mapping, CELL_MAPPING)
    yield releases.write(cell_plan_rows(mapping), CELL_PLAN)
    yield releases.write(geography.load_lau_frame(inputs.features(spark, feeds), country), LAU)


def refresh_day(spark: SparkSession, feeds: RawFeeds, releases: Releases, day, country: str = DEFAULT_COUNTRY) -> None:
    """Bring a stored warehouse up to date with one day folder, keeping all other days.

    Readers see the day, the cell plan, the areas and the mapping change in one
    switch. A refresh that fails anywhere before leaves the warehouse as it was.
    Refreshing a day again replaces that day.
    """
    releases.publish(list(written_tables(spark, feeds, releases, day, country)), keep_others=True)


def stored_event_days(releases: Releases) -> DataFrame:
    """Rows, users and first and last time of every day folder in both stored event tables."""
    full, compressed = (releases.read(name).select(F.lit(name).alias("table_name"), LOAD_DAY, "user_id", "timestamp")
                        for name in (FULL_EVENTS, COMPRESSED_EVENTS))
    return full.union(compressed).groupBy("table_name", LOAD_DAY).agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


# Plain-SQL statements of the rows each load leaves in its target.
COMPRESS_EVENTS_SQL = "WITH " + COMP_CTE + """
SELECT user_id, cell_id, first_ts AS timestamp FROM comp_groups
UNION ALL
SELECT user_id, cell_id, last_ts FROM comp_groups"""

LOAD_COMPRESSED_EVENTS_SQL = "WITH " + COMP_CTE + """
SELECT user_id, cell_id, timestamp, date FROM comp"""

LOAD_UNCOMPRESSED_EVENTS_SQL = "WITH " + FULL_CTE + """
SELECT user_id, cell_id, timestamp, date FROM full_events"""

LOAD_CELL_PLAN_SQL = "WITH " + INSIDE_CTE + """,
ee_inside AS (
    SELECT i.x, i.y FROM inside i JOIN shapes s USING (gisco_id) WHERE s.cntr_code = 'EE'
)
SELECT c.cell_id, c.latitude, c.longitude, CAST(c.valid_date_end AS DATE) AS date
FROM cells_xy c LEFT JOIN ee_inside e ON c.x = e.x AND c.y = e.y"""

# Every folder of the binary feed plus the text feed of its landing day.
LOAD_EVENT_DAYS_SQL = "WITH " + FULL_CTE.replace(
    "WHERE year = 2024 AND month = 10 AND day = 1",
    "WHERE make_date(year, month, day) BETWEEN DATE '2024-09-29' AND DATE '2024-10-02'") + """
SELECT user_id, cell_id, timestamp, date FROM full_events"""

USERS_PER_LAU_DAY_NIGHT_PER_DATE_SQL = "WITH " + FULL_CTE.replace(
    "WHERE year = 2024 AND month = 10 AND day = 1",
    "WHERE make_date(year, month, day) BETWEEN DATE '2024-09-29' AND DATE '2024-10-02'") + ",\n" + INSIDE_CTE + """
SELECT wanted.date, lau_id, any_value(ee_areas.lau_name) AS lau_name,
       count(DISTINCT seen.user_id) FILTER (seen.hour BETWEEN 7 AND 19) AS day_users,
       count(DISTINCT seen.user_id) FILTER (seen.hour NOT BETWEEN 7 AND 19) AS night_users
FROM ee_areas
CROSS JOIN (SELECT CAST(range AS DATE) AS date
            FROM range(TIMESTAMP '2024-09-29', TIMESTAMP '2024-10-03', INTERVAL 1 DAY)) wanted
LEFT JOIN (
    SELECT lau_id, date, user_id, hour(timestamp) AS hour FROM full_events JOIN cell_lau USING (cell_id)
) seen USING (lau_id, date)
GROUP BY wanted.date, lau_id"""
