"""Streaming jobs over the binary event feed (and, for the quarantine, the text feed).

Each ``start_*`` function starts a query and returns its handle; each
``read_*`` function turns the query's sink into the result table. Every
query keeps its progress and state in its own checkpoint folder, so a
stopped query resumes where it stopped, neither losing nor repeating
rows.

Two output patterns are used:

* Hourly counts run as an update-mode aggregation written through
  :func:`~cellscope.streaming.sinks.batch_versioned_writer`; the reader
  keeps each key's latest value, so the last hours are complete as soon
  as their rows are in, without waiting for a later day to move the
  watermark past them.
* Compression runs in append mode: each group is written once when its
  hour closes. At the end of a bounded input,
  :func:`drain_open_groups` writes the groups still open from the query's
  state.
* Distinct users come from a streaming de-duplication of (key, user)
  pairs in append mode (state expires with the watermark) into a Parquet
  file sink; the reader counts the pairs. Spark has no streaming
  ``count_distinct``; this is its exact equivalent.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cellscope.functions.time import DAY_HOURS, day_period, hour_bucket
from cellscope.layout import as_date
from cellscope.plans import quality
from cellscope.plans.areas import with_area
from cellscope.sources.warehouse import FULL_EVENTS, LOAD_BATCH, LOAD_DAY, Warehouse
from cellscope.streaming import outages
from cellscope.streaming.sinks import batch_versioned_writer, latest_per_key, read_sink
from cellscope.streaming.sources import DEFAULT_LATENESS, with_event_time, with_hour

HOUR = "1 hour"

# Every job has one stateful operator, so late rows can be judged by the newest
# watermark. Spark otherwise uses the one before, for chains of such operators.
# State holds a row per user, cell and hour, so it is kept on disk, with a shared bound on memory.
# Most rows are new in every batch. Whole files of them are stored and loaded faster than a log of
# single changes is replayed, and counting them would look up each row once more.
STATE_STORE = "spark.sql.streaming.stateStore"
SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(df: DataFrame, mode: str, sink: str, checkpoint: str, trigger: dict | None, versioned: bool,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer = writer.foreachBatch(batch_versioned_writer(sink)) if versioned else writer.format("parquet").option("path", sink)
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():         # a query keeps the settings it starts with
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# Events per hour -----------------------------------------------------------

def start_events_per_hour(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                          lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Hourly event counts, updated as files arrive."""
    counts = with_event_time(events, lateness) \
        .groupBy(F.window("event_time", HOUR), hour_bucket("timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("event_count")).select("hour", "event_count")
    return _start(counts, "update", sink, checkpoint, trigger, versioned=True)


def read_events_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_sink(spark, sink, "hour TIMESTAMP_NTZ, event_count BIGINT, batch INT")
    return latest_per_key(rows, ["hour"])


# Cell load per day ---------------------------------------------------------

def start_events_per_cell_per_day(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                                  lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Rows per (cell, hour, user), updated as files arrive: the grain of daily cell load.

    Hour windows keep lateness the same as in the other streams. One
    update-mode aggregation gives both numbers of the result: the reader
    sums the rows and counts the distinct users of each (cell, date).
    """
    per_user = with_event_time(events, lateness) \
        .groupBy(F.window("event_time", HOUR), hour_bucket("timestamp").alias("hour"), "cell_id", "user_id") \
        .agg(F.count(F.lit(1)).alias("rows")).select("cell_id", "hour", "user_id", "rows")
    return _start(per_user, "update", sink, checkpoint, trigger, versioned=True)


def read_events_per_cell_per_day(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_sink(spark, sink, "cell_id STRING, hour TIMESTAMP_NTZ, user_id BINARY, rows BIGINT, batch INT")
    latest = latest_per_key(rows, ["cell_id", "hour", "user_id"])
    return latest.groupBy("cell_id", F.to_date("hour").alias("date")).agg(
        F.sum("rows").cast("bigint").alias("event_count"), F.count_distinct("user_id").alias("user_count"))


# Distinct users per hour ---------------------------------------------------

def start_unique_users_per_hour(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                                lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Distinct (hour, user) pairs, each written once."""
    pairs = with_hour(events, lateness).dropDuplicates(["window", "user_id"]).select("hour", "user_id")
    return _start(pairs, "append", sink, checkpoint, trigger, versioned=False)


def read_unique_users_per_hour(spark: SparkSession, sink: str, since: str | None = None) -> DataFrame:
    """Distinct users per hour; only hours from ``since`` on when given."""
    pairs = read_sink(spark, sink, "hour TIMESTAMP_NTZ, user_id BINARY")
    if since is not None:
        pairs = pairs.where(F.col("hour") >= F.lit(since).cast("timestamp_ntz"))
    return pairs.groupBy("hour").agg(F.count("user_id").alias("unique_user_count"))


# Compression ---------------------------------------------------------------

def start_compress_events(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                          lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """First and last sighting per (user, cell, hour), across day folders.

    Append mode: a group is written once, as its two rows, when the
    watermark closes its hour; the file sink's commit log makes each
    batch's files visible exactly once, also across restarts.
    """
    groups = with_event_time(events, lateness) \
        .groupBy("user_id", "cell_id", F.window("event_time", HOUR)) \
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    rows = groups.select("user_id", "cell_id", F.explode(F.array("first_seen", "last_seen")).alias("timestamp"))
    return _start(rows, "append", sink, checkpoint, trigger, versioned=False)


def drain_open_groups(spark: SparkSession, checkpoint: str, out_path: str) -> DataFrame:
    """Write the groups still open in a stopped compression query, two rows each, to ``out_path``.

    For the end of a bounded input: groups whose hour the watermark has not
    closed yet live only in the query's state. They are read from the
    checkpoint with Spark's state data source and written to a new folder.
    """
    state = spark.read.format("statestore").load(checkpoint)
    first, last = state.select("value.*").columns[:2]
    rows = state.select(F.col("key.user_id").alias("user_id"), F.col("key.cell_id").alias("cell_id"),
                        F.explode(F.array(F.col(f"value.{first}"), F.col(f"value.{last}"))).alias("timestamp"))
    rows.write.parquet(out_path)
    return spark.read.parquet(out_path)


def read_compressed_events(spark: SparkSession, sink: str, drained: str | None = None) -> DataFrame:
    """The compressed rows written by the stream, plus drained open groups not written since."""
    schema = "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ"
    written = read_sink(spark, sink, schema)
    if drained is None:
        return written
    group = [F.col("user_id"), F.col("cell_id"), F.to_date("timestamp").alias("_d"), F.hour("timestamp").alias("_h")]
    closed = written.select(*group).distinct()
    extra = read_sink(spark, drained, schema).withColumns({"_d": F.to_date("timestamp"), "_h": F.hour("timestamp")})
    keys = ["user_id", "cell_id", "_d", "_h"]
    cond = [extra[k].eqNullSafe(closed[k]) for k in keys]
    return written.unionByName(extra.join(closed, cond, "left_anti").select("user_id", "cell_id", "timestamp"))


# Distinct users per area ---------------------------------------------------

def _with_area(events: DataFrame, lookup: DataFrame, lateness: str) -> DataFrame:
    return with_area(with_hour(events, lateness), lookup, columns=("lau_id",))


def start_users_per_lau_per_hour(events: DataFrame, lookup: DataFrame, sink: str, checkpoint: str,
                                 trigger: dict | None = None, lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Distinct (area, hour, user) triples of events joined to the static cell lookup."""
    triples = _with_area(events, lookup, lateness).dropDuplicates(["lau_id", "window", "user_id"]) \
        .select("lau_id", "hour", "user_id")
    return _start(triples, "append", sink, checkpoint, trigger, versioned=False)


def read_users_per_lau_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    triples = read_sink(spark, sink, "lau_id STRING, hour TIMESTAMP_NTZ, user_id BINARY")
    return triples.groupBy("lau_id", "hour").agg(F.count("user_id").alias("user_count"))


def start_users_per_lau_day_night(events: DataFrame, lookup: DataFrame, sink: str, checkpoint: str,
                                  trigger: dict | None = None, lateness: str = DEFAULT_LATENESS,
                                  day_hours: tuple[int, int] = DAY_HOURS) -> StreamingQuery:
    """Distinct (date, area, period, user) rows; a date closes once the watermark passes it."""
    rows = _with_area(events, lookup, lateness) \
        .withColumn("period", day_period("timestamp", day_hours)) \
        .dropDuplicates(["window", "lau_id", "period", "user_id"]) \
        .select(F.to_date("timestamp").alias("date"), "lau_id", "period", "user_id")
    return _start(rows, "append", sink, checkpoint, trigger, versioned=False)


def read_users_per_lau_day_night(spark: SparkSession, sink: str, dates=None) -> DataFrame:
    """Day and night distinct users per (date, area); only ``dates`` when given."""
    rows = read_sink(spark, sink, "date DATE, lau_id STRING, period STRING, user_id BINARY").distinct()
    if dates is not None:
        rows = rows.where(F.col("date").isin([as_date(d) for d in dates]))
    counts = rows.groupBy("date", "lau_id", "period").agg(F.count("user_id").alias("users"))
    return counts.groupBy("date", "lau_id").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "day", F.col("users"))), F.lit(0)).cast("bigint").alias("day_users"),
        F.coalesce(F.sum(F.when(F.col("period") == "night", F.col("users"))), F.lit(0)).cast("bigint")
        .alias("night_users"))


# Silent cells --------------------------------------------------------------

def start_cell_outages(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                       lateness: dt.timedelta = dt.timedelta(hours=48), limit: dt.timedelta = dt.timedelta(hours=6),
                       since: str | None = None) -> StreamingQuery:
    """Report each cell that has no events for ``limit`` while others have, as soon as the latest event shows it.

    The sink gets a row when an outage begins, when it ends, and when a late
    event shows that there was none (``withdrawn``). An outage is known by its cell and
    last event, so its first row is the alarm. Events before ``since`` (clock
    resets) are ignored. Silence that still lasts is measured to the millisecond.
    """
    delay = lateness + dt.timedelta(milliseconds=1)      # Spark also drops rows exactly at the watermark
    timed = events.where(F.col("cell_id").isNotNull() & F.col("timestamp").isNotNull())
    if since is not None:
        timed = timed.where(F.col("timestamp") >= F.lit(since).cast("timestamp_ntz"))
    late = with_event_time(timed, f"{delay // dt.timedelta(milliseconds=1)} milliseconds")
    group = F.pmod(F.hash("cell_id"), F.lit(outages.CELL_GROUPS)).alias("cell_group")
    changes = late.select(group, "cell_id", "timestamp", "event_time").groupBy("cell_group").applyInPandasWithState(
        outages.outage_changes(limit, delay), outages.CHANGE_SCHEMA, outages.STATE_SCHEMA, "update", "EventTimeTimeout")
    return _start(changes, "update", sink, checkpoint, trigger, versioned=True)


def read_cell_outages(spark: SparkSession, sink: str) -> DataFrame:
    """All outages as known now; ``next_event`` is NULL while one lasts."""
    known = latest_per_key(read_sink(spark, sink, outages.CHANGE_SCHEMA + ", batch int"), ["cell_id", "last_event"])
    return known.where(~F.col("withdrawn")).select("cell_id", "last_event", "next_event")


# Quarantine ----------------------------------------------------------------

def quarantine_writer(good_path: str, bad_path: str):
    """foreachBatch function routing passing rows and quarantined rows to their folders.

    The batch is kept on disk between the two writes: in memory, a task would hold all rows it reads.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            batch.where(F.col("reason").isNull()).select("user_id", "cell_id", "timestamp", "date") \
                .write.mode("overwrite").parquet(f"{good_path.rstrip('/')}/{LOAD_BATCH}={batch_id}")
            batch.where(F.col("reason").isNotNull()) \
                .select("source", "user_id", "cell_id", "raw_timestamp", "reason") \
                .write.mode("overwrite").parquet(f"{bad_path.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_quarantine(binary: DataFrame, text: DataFrame | None, wh: Warehouse, day, bad_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving rows of both feeds: good rows go to ``day`` in the full-events table, bad rows to quarantine.

    Each batch has its own folder in both places, so a batch that runs again replaces itself.
    """
    good_path = f"{wh.path(FULL_EVENTS)}/{LOAD_DAY}={as_date(day)}"
    tagged = quality.tagged_feeds(binary, text)
    writer = tagged.writeStream.option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).foreachBatch(quarantine_writer(good_path, bad_path))
    return writer.start()


def read_quarantine(spark: SparkSession, bad_path: str) -> DataFrame:
    rows = read_sink(spark, bad_path, "source STRING, user_id STRING, cell_id STRING, raw_timestamp STRING, "
                                      "reason STRING, batch INT")
    return rows.select("source", "user_id", "cell_id", "raw_timestamp", "reason")

