"""Hard negatives for training embedding models, by segment summary filtering.

For each anchor vector and each of its positives, the closest rows of the same
label, the best rows of another label are wanted whose score lies in a band
below the positive's. A score is the inner product with the anchor.

Every vector is cut into segments, and each segment is summed up by its mean and
its deviation. The inner product of two segments is the product of their means,
plus or minus at most the product of their deviations, times their length. These
bounds rule most rows out. The rest is bounded again with shorter segments and
scored exactly at last.

Rows lie in chunks; each chunk stays in one task and the anchors stream past it,
so memory does not grow with the table. Labels take no part in the layout: a
label that holds a third of all rows loads no task more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cellscope.llm.storage import Workspace

# Length of the segments, level by level.
SEGMENTS = (32, 8)
CHUNK_ROWS = 1 << 15
# Questions bounded at once against a chunk.
_TOGETHER = 64
_ROUNDING = 1e-9


def summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, both scaled by the root of its length."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    spread = (vectors - np.repeat(means, sizes, axis=1)) ** 2
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(spread, starts, axis=1))


class _Chunk:
    """Rows of one chunk with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [summaries(vectors, length) for length in SEGMENTS]

    def best(self, anchors, labels, vectors, lowest, highest, most: int, same: bool):
        """For every question the ``most`` best rows with scores from ``lowest`` to ``highest``.

        Returns the number of the question, the row's id and its score.
        """
        questions = [summaries(vectors, length) for length in SEGMENTS]
        slack = _ROUNDING * np.sqrt((vectors ** 2).sum(1) * (self.vectors ** 2).sum(1).max(initial=0)) + _ROUNDING
        (means, spread), (row_means, row_spread) = questions[0], self.levels[0]
        middle, reach = means @ row_means.T, spread @ row_spread.T + slack[:, None]
        allowed = ((self.labels == labels[:, None]) == same) & (self.ids != anchors[:, None])
        out = []
        for i in range(len(anchors)):
            rows = np.flatnonzero(allowed[i])
            low, high = middle[i, rows] - reach[i, rows], middle[i, rows] + reach[i, rows]
            for level in range(len(SEGMENTS)):
                if level:
                    (means, spread), (row_means, row_spread) = questions[level], self.levels[level]
                    centre, width = row_means[rows] @ means[i], row_spread[rows] @ spread[i] + slack[i]
                    low, high = centre - width, centre + width
                sure = low[(low >= lowest[i]) & (high <= highest[i])]
                bar = np.partition(sure, -most)[-most] if len(sure) >= most else -np.inf
                rows = rows[(high >= max(bar, lowest[i] - slack[i])) & (low <= highest[i] + slack[i])]
            score = self.vectors[rows] @ vectors[i]
            fits = (score >= lowest[i]) & (score <= highest[i])
            rows, score = rows[fits], score[fits]
            first = np.lexsort((self.ids[rows], -score))[:most]
            out.append((np.full(len(first), i), self.ids[rows][first], score[first]))
        return [np.concatenate(column) for column in zip(*out)]


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _best_rows(most: int, same: bool):
    """Answer questions from rows sorted by size and chunk, each chunk's rows before the questions to it."""
    def answers(table, chunk, size):
        for a in range(0, len(table), _TOGETHER):
            part = table.slice(a, _TOGETHER)
            question, anchor, label, low, high = (part.column(i).to_numpy() for i in (3, 4, 5, 6, 7))
            index, ids, score = chunk.best(anchor, label, _vectors(part.column(8), size), low, high, most, same)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[index]), pa.array(question[index]), pa.array(ids), pa.array(score)],
                                             ["anchor_id", "question", "id", "score"])

    def run(batches):
        place, held, chunk = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])[:len(keys)])
            for a, b in zip(starts, np.append(starts[1:], len(keys))):
                size, number, asks = keys[a]
                part = batch.slice(a, b - a)
                if place != (size, number):
                    place, held, chunk = (size, number), [], None
                if not asks:
                    held.append((part.column(4).to_numpy(), part.column(5).to_numpy(), _vectors(part.column(8), size)))
                elif held:
                    if chunk is None:
                        chunk = _Chunk(*[np.concatenate(c) for c in zip(*held)])
                    yield from answers(part, chunk, size)
    return run


def _ask(rows: DataFrame, questions: DataFrame, chunks: int, most: int, same: bool) -> DataFrame:
    """The best ``most`` rows for every question, over all chunks."""
    held = rows.select("size", F.pmod(F.hash("id"), F.lit(chunks)).alias("chunk"), F.lit(0).alias("asks"),
                       F.lit(0).cast("long").alias("question"), "id", "label", F.lit(0.0).alias("low"), F.lit(0.0).alias("high"),
                       "vector")
    asked = questions.select("size", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(1).alias("asks"),
                             "question", "id", "label", "low", "high", "vector")
    found = (held.union(asked).repartition("size", "chunk").sortWithinPartitions("size", "chunk", "asks")
             .mapInArrow(_best_rows(most, same), "anchor_id long, question long, id long, score double"))
    order = Window.partitionBy("anchor_id", "question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """The best rows of other labels for every anchor and each of its positives.

    An anchor's positives are its ``positives`` best other rows of the same
    label. A negative's score lies between ``lowest`` and ``highest`` percent of
    the positive's. Returns anchor_id, positive_id, ``rank`` from 1, negative_id
    and both scores as doubles; equal scores come by smaller id. Sums of whole
    numbers below 2**53 are exact.

    Rows without an id, label or vector, and those with a NULL or non-finite
    component or no component, take no part. Only vectors of equal length are
    compared. Rows that repeat an anchor's id are never its own positives or
    negatives. An anchor without positives or negatives gives no rows.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = work.save(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite)
                     .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             F.size(vector).alias("size"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    chunks = -(-rows.count() // CHUNK_ROWS) or 1
    anchors = rows.where("anchor").drop("anchor")
    any_score = anchors.select("*", F.lit(0).cast("long").alias("question"), F.lit(float("-inf")).alias("low"),
                               F.lit(float("inf")).alias("high"))
    closest = work.save(_ask(rows, any_score, chunks, positives, True)
                        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    banded = (anchors.join(closest, F.col("id") == F.col("anchor_id"))
              .withColumn("question", F.col("positive_id"))
              .withColumn("low", F.col("positive_score") * lowest / 100).withColumn("high", F.col("positive_score") * highest / 100))
    found = _ask(rows, banded, chunks, negatives, False)
    return (found.withColumnRenamed("question", "positive_id").join(closest, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
