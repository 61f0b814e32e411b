"""Normalising raw event rows to the warehouse's event schema.

Both feeds become ``user_id STRING, cell_id STRING, timestamp
TIMESTAMP_NTZ, date DATE``. The choice of conversion follows the column's
type, so empty input and mixed feeds need no special case. Rows are never
dropped for bad fields: an unreadable time becomes NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cellscope.functions.ids import cell_text, user_hex
from cellscope.functions.time import parse_event_time

EVENT_COLUMNS = ("user_id", "cell_id", "timestamp", "date")


def normalized_columns(df: DataFrame) -> dict[str, F.Column]:
    schema = df.schema
    ts = parse_event_time("timestamp", schema["timestamp"].dataType)
    return {
        "user_id": user_hex("user_id", schema["user_id"].dataType),
        "cell_id": cell_text("cell_id"),
        "timestamp": ts,
    }


def normalize_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One normalised row per input row; ``keep`` carries extra columns along."""
    cols = normalized_columns(df)
    out = df.select(*[cols[c].alias(c) for c in ("user_id", "cell_id", "timestamp")], *keep)
    return out.select("user_id", "cell_id", "timestamp", F.to_date("timestamp").alias("date"), *keep)


def union_feeds(frames: list[DataFrame | None]) -> DataFrame:
    """Union-all of normalised feeds (NULL entries are skipped)."""
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)
