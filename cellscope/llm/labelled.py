"""A bounded sample of labelled texts, and scoring of whole tables by a trained model."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cellscope.llm.storage import tell_workers_package


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: the checksum of its id, as text, has remainder ``part``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, apart: Column,
                most: int, *more: str) -> DataFrame:
    """At most ``most`` labelled texts outside the held-out part, chosen by the hash of their id."""
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = known.where(~apart).dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.select(id_col, F.col(text_col).alias("_text"), *[F.col(c).alias(f"_more{i}") for i, c in enumerate(more)]).join(
        F.broadcast(chosen), id_col).select(id_col, "_text", "_label", *[f"_more{i}" for i in range(len(more))])


def sample_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, apart: Column,
                 most: int, *more: str) -> tuple[list, ...]:
    """The texts of :func:`sample_rows`, their labels and the values of each column in ``more``."""
    rows = sample_rows(docs, labels, id_col, text_col, label_col, apart, most, *more).collect()
    rows.sort(key=lambda r: (r[0], r[1] or ""))
    return ([(r["_text"] or "").encode() for r in rows], [r["_label"] for r in rows],
            *[[r[f"_more{i}"] for r in rows] for i in range(len(more))])


def score_texts(docs: DataFrame, id_col: str, text_col: str, score: Callable[..., np.ndarray], apart: Column,
                *more: str) -> DataFrame:
    """The id, ``held_out``, ``score`` and ``predicted`` of every text.

    ``score`` maps an array of texts, and one for each column in ``more``, to probabilities.
    """
    tell_workers_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score(*batch.columns[2:]), pa.float64())],
                                             ["id", "held_out", "score"])
    scored = docs.select(F.col(id_col).cast("long"), apart, F.col(text_col), *more).mapInArrow(
        run, "id long, held_out boolean, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
