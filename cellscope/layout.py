"""Where the raw feeds of a landing area live.

A landing area holds the event feeds, the cell-plan exports and the
boundary features. Each may be a single Parquet file carrying folder
columns (year, month, day) or a ``year=/month=/day=`` folder tree; Spark
reads both the same way, and a filter on the folder columns prunes
folders in the second case and row groups in the first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from cellscope import DEFAULT_DAY


def as_date(day) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


@dataclass(frozen=True)
class RawFeeds:
    """Paths of the raw inputs.

    ``events`` is the binary event feed, ``events_text`` the text-typed
    feed, ``cell_files`` the cell-plan exports of one snapshot and
    ``boundaries`` the municipality features (a table with one row per
    feature, or a GeoJSON file). A text feed without folder columns is one
    file landed in the folder of ``text_feed_day``. With
    ``mixed_day_folders`` the event tree's day folders hold the files of
    both feeds together and are read file group by file group.
    """

    events: str
    events_text: str | None
    cell_files: tuple[str, ...]
    boundaries: str
    text_feed_day: dt.date = field(default_factory=lambda: as_date(DEFAULT_DAY))
    mixed_day_folders: bool = False

    def day_folder(self, day) -> str:
        """The ``year=/month=/day=`` folder of ``day`` under the event tree."""
        d = as_date(day)
        return f"{self.events.rstrip('/')}/year={d.year}/month={d.month}/day={d.day}"

    @classmethod
    def tree(cls, events_root: str, cell_files, boundaries: str) -> "RawFeeds":
        """An event tree whose day folders may hold files of both feeds, of any column types."""
        return cls(events=events_root, events_text=None, cell_files=tuple(cell_files), boundaries=boundaries,
                   mixed_day_folders=True)

    @classmethod
    def under(cls, root: str, text_feed_day=DEFAULT_DAY, snapshot: str = "") -> "RawFeeds":
        """The conventional file names inside one landing folder; ``snapshot`` ends the cell exports' names."""
        root = root.rstrip("/")
        return cls(
            events=f"{root}/net_events.parquet",
            events_text=f"{root}/net_events_text.parquet",
            cell_files=(f"{root}/cell_export{snapshot}.parquet", f"{root}/cell_export_nr{snapshot}.parquet"),
            boundaries=f"{root}/lau_features.parquet",
            text_feed_day=as_date(text_feed_day),
        )
