"""Streaming jobs over small event files, stopped and resumed between arrivals.

Events are made up for the test; each list lands as one file.
"""

import datetime as dt
import os
import time

import pandas as pd
from cellscope.streaming import jobs


def t(day, hh, mm=0):
    return dt.datetime(2024, 9, 28, hh, mm) + dt.timedelta(days=day)


U1, U2, U3 = b"\x01", b"\x02", b""

FILES = [
    [(U1, "c1", t(1, 7, 5)), (U1, "c1", t(1, 7, 40)), (U2, "c1", t(1, 7, 50)), (U1, "c2", t(1, 22))],
    [(U3, "c1", t(2, 8)), (U1, "c1", t(1, 7, 59)), (None, "c1", t(2, 8, 30)), (U2, None, t(2, 9))],
    [(U1, "c1", dt.datetime(1970, 1, 1, 0, 5)), (U2, "c2", t(3, 23, 59)), (U2, "c2", None)],
    [(U1, "c2", t(0, 5))],
]


def silences(rows, hours=6):
    """Outages by the stated rule, over all rows at once."""
    limit, out = dt.timedelta(hours=hours), set()
    latest = max(ts for _, ts in rows)
    for cell in {c for c, _ in rows}:
        times = sorted({ts for c, ts in rows if c == cell})
        out |= {(cell, a, b) for a, b in zip(times, times[1:]) if b - a >= limit}
        if latest - times[-1] >= limit:
            out.add((cell, times[-1], None))
    return out


def test_quarantine_holds_no_batch_in_memory(spark, tmp_path, monkeypatch):
    batch = spark.createDataFrame([("binary", "01", "c1", t(1, 7), t(1, 7).date(), "raw", None)],
                                  "source string, user_id string, cell_id string, timestamp timestamp_ntz, date date, "
                                  "raw_timestamp string, reason string")
    levels, unpersist = [], type(batch).unpersist
    monkeypatch.setattr(type(batch), "unpersist", lambda self, *args: levels.append(self.storageLevel) or unpersist(self, *args))
    jobs.quarantine_writer(str(tmp_path / "good"), str(tmp_path / "bad"))(batch, 0)
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]
