"""Packing token sequences by non-negative least squares.

Documents are cut into full windows and one rest each. Only the histogram of
rest lengths, at most a window's length of numbers, reaches the driver. There
combinations of two or three lengths that fill a window exactly are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded down, and what is left is packed greedily. Pieces
then find their sequence by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cellscope.llm import tokens
from cellscope.llm.storage import Workspace

END_ID = 0
FIT_STEPS = 200
PIECES = ("id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, part int, nth long")


def _piece_rows(vocabulary: str, window: int, keep_ids: bool):
    """Cut each text's ids, with the closing id, into pieces numbered per length within the task."""
    def run(batches):
        encoding, seen, part = tokens.load(vocabulary), Counter(), TaskContext.get().partitionId()
        special = encoding.special_tokens_set
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.asarray(encoding.encode_to_numpy(text.as_py() or "", allowed_special=special), np.uint32)
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    length = len(piece) // 4
                    rows.append((key.as_py(), start, length, zlib.crc32(piece), len(ids), piece if keep_ids else None,
                                 part, seen[length]))
                    seen[length] += 1
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)],
                                             [c.split()[0] for c in PIECES.split(", ")])
    return run


def filling_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill a window; a pair's third length is 0."""
    held = np.zeros(window + 1, bool)
    held[lengths] = True
    one, two = (a.ravel() for a in np.meshgrid(lengths, lengths, indexing="ij"))
    third = window - one - two
    fits = (one >= two) & (third >= 0) & (third <= two)
    one, two, third = one[fits], two[fits], third[fits]
    fits = (third == 0) | held[third]
    return np.stack([one[fits], two[fits], third[fits]], 1)


def fit_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the used lengths near the histogram, by multiplicative updates."""
    goal = histogram.astype(float)
    goal[0] = 0
    pull = goal[combinations].sum(1)
    counts = np.full(len(combinations), goal.sum() / max(1, 3 * len(combinations)))
    for _ in range(FIT_STEPS):
        used = np.bincount(combinations.ravel(), np.repeat(counts, 3), minlength=len(goal))
        used[0] = 0
        counts *= pull / np.maximum(used[combinations].sum(1), 1e-12)
    return counts


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths put together in one sequence, and how often; every piece of the histogram is used once."""
    left = histogram.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    present = np.flatnonzero(left)
    if len(present):
        combinations = filling_combinations(present, window)
        counts = fit_counts(combinations, left[:window + 1]) if len(combinations) else np.empty(0)
        for i in np.argsort(-counts, kind="stable"):
            if counts[i] < 1:
                break
            lengths = Counter(int(n) for n in combinations[i] if n)
            count = min(int(counts[i]), *(int(left[n]) // k for n, k in lengths.items()))
            if count:
                plan.append((tuple(lengths.elements()), count))
                for n, k in lengths.items():
                    left[n] -= k * count
    while left.any():
        lengths, gap = Counter(), window
        present = np.flatnonzero(left)
        while True:
            fitting = present[:np.searchsorted(present, gap, side="right")]
            fitting = fitting[[left[n] > lengths[int(n)] for n in fitting]] if len(fitting) else fitting
            if not len(fitting):
                break
            lengths[int(fitting[-1])] += 1
            gap -= int(fitting[-1])
        count = min(int(left[n]) // k for n, k in lengths.items())
        plan.append((tuple(lengths.elements()), count))
        for n, k in lengths.items():
            left[n] -= k * count
    return plan


def _placement(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of first rank, first sequence and offset, ascending by rank."""
    used, rows, sequence = Counter(), {}, 0
    for lengths, count in plan:
        offset = 0
        for n in lengths:
            rows.setdefault(n, []).append((used[n], sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    return {n: np.array(r, np.int64) for n, r in rows.items()}


def _place_rows(placement):
    def run(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for n in np.unique(length):
                rows, own = placement.value[int(n)], np.flatnonzero(length == n)
                at = rows[np.searchsorted(rows[:, 0], rank[own], side="right") - 1]
                sequence[own], offset[own] = at[:, 1] + rank[own] - at[:, 0], at[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:6], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Pieces of every document with their place in sequences of at most ``window`` tokens.

    A document's ids end with id 0; a NULL or empty text is that id alone.
    Returns per piece the id, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``ids`` (little-endian unsigned
    32-bit numbers, NULL without ``keep_ids``), ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    pieces = Workspace(spark, "packing").save(docs.select(F.col(id_col).cast("long"), F.col(text_col))
                                                .mapInArrow(_piece_rows(vocabulary, window, keep_ids), PIECES))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    placement = spark.sparkContext.broadcast(_placement(plan_sequences(histogram, window)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    fields = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long"
    return (pieces.join(bases, ["length", "part"])
            .select("id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("nth") + F.col("base")).alias("rank"))
            .mapInArrow(_place_rows(placement), fields).withColumnRenamed("id", id_col))
