"""Checks on the raw event feeds: late rows, duplicates, bad rows, unknown cells.

All are single aggregations or equi-joins over the events; none pulls a
group or a table to one task or to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from cellscope.functions.time import timestamp_text
from cellscope.operators.compress import count_groups
from cellscope.operators.normalize import normalize_events
from cellscope.plans.sql_fragments import FULL_CTE, RAW_DAY_CTE
from cellscope.sources.events import FOLDER_COLUMNS, folder_date

RAW_COLUMNS = ("user_id", "cell_id", "timestamp", *FOLDER_COLUMNS)


def normalize_user_ids(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL binary ids with their lower-case hex text."""
    return raw.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("raw_id")).distinct() \
        .select("raw_id", F.lower(F.hex("raw_id")).alias("user_hex"))


NORMALIZE_USER_IDS_SQL = """
SELECT DISTINCT user_id AS raw_id, lower(hex(user_id)) AS user_hex FROM net_events WHERE user_id IS NOT NULL"""

READ_DAY_SQL = "WITH " + RAW_DAY_CTE + """
SELECT user_id, cell_id, timestamp, year, month, day FROM raw_day"""


def late_events_report(raw: DataFrame) -> DataFrame:
    """Per folder day and timestamp date, rows filed in a folder of another date."""
    dated = raw.select("user_id", folder_date().alias("folder_day"), F.to_date("timestamp").alias("event_date"))
    late = dated.where(F.col("event_date").isNull() | (F.col("event_date") != F.col("folder_day")))
    return late.groupBy("folder_day", "event_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("user_count"))


LATE_EVENTS_REPORT_SQL = """
SELECT make_date(year, month, day) AS folder_day, CAST(timestamp AS DATE) AS event_date,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM net_events
WHERE CAST(timestamp AS DATE) IS NULL OR CAST(timestamp AS DATE) <> make_date(year, month, day)
GROUP BY 1, 2"""


def duplicate_events_report(raw: DataFrame) -> DataFrame:
    """Raw rows delivered two or more times, with their number of copies (NULL equals NULL)."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


DUPLICATE_EVENTS_REPORT_SQL = """
SELECT user_id, cell_id, timestamp, year, month, day, count(*) AS copies
FROM net_events GROUP BY ALL HAVING count(*) >= 2"""


def compression_ratio_per_day(raw: DataFrame) -> DataFrame:
    """Raw rows, compression groups and compressed rows per folder day."""
    per_day = count_groups(raw.withColumn("folder_day", folder_date()), keys=("folder_day",))
    return per_day.select(
        "folder_day", F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("groups").cast("bigint").alias("groups"),
        (F.col("groups") * 2).cast("bigint").alias("compressed_rows"),
        (F.col("groups") * 2 / F.col("raw_rows")).cast("double").alias("ratio"))


COMPRESSION_RATIO_PER_DAY_SQL = """
WITH g AS (
    SELECT make_date(year, month, day) AS folder_day, count(*) AS n
    FROM net_events GROUP BY year, month, day, user_id, cell_id, CAST(timestamp AS DATE), hour(timestamp)
)
SELECT folder_day, sum(n)::BIGINT AS raw_rows, count(*) AS groups, 2 * count(*) AS compressed_rows,
       2 * count(*) / sum(n)::DOUBLE AS ratio
FROM g GROUP BY 1"""


def events_at_unknown_cells(full: DataFrame, plan_cells: DataFrame) -> DataFrame:
    """Cell ids seen in events but in no cell plan (exact text), with their traffic.

    Events are first reduced to one row per cell; only that small table
    meets the plan's ids, in an anti-join.
    """
    per_cell = full.where(F.col("cell_id").isNotNull()).groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("user_count"))
    known = plan_cells.select("cell_id").where(F.col("cell_id").isNotNull()).distinct()
    return per_cell.join(known, "cell_id", "left_anti")


EVENTS_AT_UNKNOWN_CELLS_SQL = "WITH " + FULL_CTE + """
SELECT cell_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM full_events
WHERE cell_id IS NOT NULL
  AND cell_id NOT IN (SELECT cell_id FROM cell_export WHERE cell_id IS NOT NULL
                      UNION SELECT cell_id FROM cell_export_nr)
GROUP BY 1"""


def _raw_time_text(df: DataFrame) -> F.Column:
    dtype = df.schema["timestamp"].dataType
    if isinstance(dtype, StringType):
        return F.col("timestamp")
    return timestamp_text(F.col("timestamp").cast("timestamp_ntz"))


def tag_events(df: DataFrame, source: str) -> DataFrame:
    """Normalised rows with their source feed, raw time text and failed check.

    ``reason`` is the first failing check in the order 'user' (NULL or
    empty id), 'cell' (NULL id) and 'time' (NULL or unreadable time), or
    NULL when the row passes.
    """
    tagged = normalize_events(df.withColumn("_raw_ts", _raw_time_text(df)), keep=("_raw_ts",))
    reason = F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), F.lit("user")) \
        .when(F.col("cell_id").isNull(), F.lit("cell")) \
        .when(F.col("timestamp").isNull(), F.lit("time"))
    return tagged.select(F.lit(source).alias("source"), "user_id", "cell_id", "timestamp", "date",
                         F.col("_raw_ts").alias("raw_timestamp"), reason.alias("reason"))


def tagged_feeds(binary: DataFrame, text: DataFrame | None) -> DataFrame:
    frames = [tag_events(binary, "binary")]
    if text is not None:
        frames.append(tag_events(text, "text"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_bad_events(binary: DataFrame, text: DataFrame | None) -> DataFrame:
    """Rows that cannot be loaded, with their source, raw time text and reason."""
    return tagged_feeds(binary, text).where(F.col("reason").isNotNull()) \
        .select("source", "user_id", "cell_id", "raw_timestamp", "reason")


QUARANTINE_BAD_EVENTS_SQL = "WITH " + RAW_DAY_CTE + r""",
tagged AS (
    SELECT 'binary' AS source, lower(hex(user_id)) AS user_id, cell_id, timestamp AS ts,
           CASE WHEN timestamp IS NULL THEN NULL
                WHEN microsecond(timestamp) % 1000000 = 0 THEN strftime(timestamp, '%Y-%m-%d %H:%M:%S')
                ELSE strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS raw_timestamp
    FROM raw_day
    UNION ALL
    SELECT 'text', user_id, CAST(cell_id AS VARCHAR),
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END,
           timestamp
    FROM net_events_text
)
SELECT source, user_id, cell_id, raw_timestamp,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 'user' WHEN cell_id IS NULL THEN 'cell' ELSE 'time' END AS reason
FROM tagged WHERE user_id IS NULL OR user_id = '' OR cell_id IS NULL OR ts IS NULL"""
