"""Audits of the cell plan: changes between two snapshots, and cells that fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellscope.functions.time import hour_bucket
from cellscope.plans.mobility import FULL_DAYS_CTE


def cell_plan_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells added, removed or moved between two plans, with their distinct positions in each."""
    def positions(cells: DataFrame, name: str) -> DataFrame:
        known = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        return cells.groupBy("cell_id").agg(
            F.sort_array(F.collect_set(F.when(known, F.array("longitude", "latitude")))).alias(name))

    none = F.array().cast("array<array<double>>")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "moved")
    return (positions(old, "old").join(positions(new, "new"), "cell_id", "full").withColumn("change", change)
            .where("change IS NOT NULL")
            .select("cell_id", "change", F.coalesce("old", none).alias("old_positions"), F.coalesce("new", none).alias("new_positions")))


def longest_silence_per_cell(events: DataFrame, cells: DataFrame, start: str, end: str) -> DataFrame:
    """Each planned cell's longest stretch without events from ``start`` up to ``end``; the earliest of equal ones.

    Gaps are taken within each hour first and then between hours, so a busy
    cell's events are never ordered in one task.
    """
    low, high = (F.lit(t).cast("timestamp_ntz") for t in (start, end))

    def gap(one: Column, two: Column) -> Column:
        span = lambda a, b: F.timestamp_diff("MICROSECOND", a, b)
        return F.when(one.isNotNull() & two.isNotNull(), F.struct(
            span(one, two).alias("length"), span(one, low).alias("earliness"), one.alias("start"), two.alias("end")))

    times = (events.where((F.col("timestamp") >= low) & (F.col("timestamp") < high)).groupBy("cell_id", "timestamp")
             .agg(F.count("*").alias("n")).withColumn("hour", hour_bucket("timestamp")))
    before = F.lag("timestamp").over(Window.partitionBy("cell_id", "hour").orderBy("timestamp"))
    hourly = (times.withColumn("gap", gap(before, F.col("timestamp"))).groupBy("cell_id", "hour")
              .agg(F.sum("n").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("gap").alias("gap")))
    previous = F.coalesce(F.lag("last").over(Window.partitionBy("cell_id").orderBy("hour")), low)
    busy = (hourly.withColumn("between", gap(previous, F.col("first"))).groupBy("cell_id")
            .agg(F.sum("n").alias("n"), F.greatest(F.max("gap"), F.max("between"), gap(F.max("last"), high)).alias("gap")))
    return cells.select("cell_id").distinct().join(busy, "cell_id", "left").select(
        "cell_id", F.coalesce("n", F.lit(0)).alias("event_count"), F.coalesce("gap.start", low).alias("silence_start"),
        F.coalesce("gap.end", high).alias("silence_end"))


CELL_PLAN_CHANGES_SQL = """WITH plans AS (
    SELECT 'old' AS plan, cell_id, longitude, latitude FROM cell_export
    UNION ALL SELECT 'old', cell_id, longitude, latitude FROM cell_export_nr
    UNION ALL SELECT 'new', cell_id, longitude, latitude FROM cell_export_next
    UNION ALL SELECT 'new', cell_id, longitude, latitude FROM cell_export_nr_next
),
sets AS (
    SELECT cell_id, count(*) FILTER (plan = 'old') AS in_old, count(*) FILTER (plan = 'new') AS in_new,
           coalesce(list_sort(list(DISTINCT [longitude, latitude]) FILTER (plan = 'old' AND longitude + latitude IS NOT NULL)), []) AS o,
           coalesce(list_sort(list(DISTINCT [longitude, latitude]) FILTER (plan = 'new' AND longitude + latitude IS NOT NULL)), []) AS n
    FROM plans GROUP BY cell_id
)
SELECT cell_id, CASE WHEN in_old = 0 THEN 'added' WHEN in_new = 0 THEN 'removed' ELSE 'moved' END, o, n
FROM sets WHERE in_old = 0 OR in_new = 0 OR o <> n"""

LONGEST_SILENCE_PER_CELL_SQL = "WITH " + FULL_DAYS_CTE + """,
planned AS (SELECT cell_id FROM cell_export UNION SELECT cell_id FROM cell_export_nr),
heard AS (
    SELECT cell_id, timestamp AS t FROM full_events JOIN planned USING (cell_id)
    WHERE timestamp >= TIMESTAMP '2024-09-29' AND timestamp < TIMESTAMP '2024-10-03'
),
marks AS (
    SELECT cell_id, t, 1 AS n FROM heard UNION ALL SELECT cell_id, TIMESTAMP '2024-09-29', 0 FROM planned
    UNION ALL SELECT cell_id, TIMESTAMP '2024-10-03', 0 FROM planned
),
gaps AS (
    SELECT *, lead(t) OVER (PARTITION BY cell_id ORDER BY t) AS u, sum(n) OVER (PARTITION BY cell_id)::BIGINT AS events FROM marks
)
SELECT cell_id, events, t, u FROM gaps WHERE u IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY u - t DESC, t) = 1"""
