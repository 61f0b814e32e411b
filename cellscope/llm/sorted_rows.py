"""Passes over partitions sorted by a key, which hold no more than a row or a run at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def shared_rows(batches):
    """Of (signature, set_key) rows sorted by both, each distinct one whose signature has several sets."""
    last = np.empty((0, 2), np.int64)       # the newest row, and whether it was given out
    given = False
    for batch in batches:
        rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
        rows = np.concatenate([last, rows])
        fresh = np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)]) if len(rows) else np.empty(0, bool)
        rows = rows[fresh]
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        newest = shared[-1]
        if len(last) and given:
            newest = newest or len(rows) == 1
            shared[0] = False
        last, given = rows[-1:], bool(newest)
        yield pa.RecordBatch.from_arrays([pa.array(rows[shared, 0]), pa.array(rows[shared, 1])],
                                         ["signature", "set_key"])


def whole_runs(batches, width: int):
    """Regroup batches sorted by their first ``width`` columns so that no run of equal keys is cut."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(width)], 1)
        if held and (keys[0] != [c[-1].as_py() for c in held[-1].columns[:width]]).any():
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        breaks = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        if len(breaks):
            yield pa.Table.from_batches([*held, batch.slice(0, breaks[-1])]).combine_chunks()
            held = []
        held.append(batch.slice(breaks[-1] if len(breaks) else 0))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
