"""Stretches of words that repeat themselves, found by joining suffixes in order of their common prefixes.

A run is a stretch of words with a smallest period q, at least two periods
long, that no neighbouring word extends. The suffixes of a text are sorted, and
neighbours are joined by decreasing length of their common prefix, as Kruskal's
algorithm joins nodes by weight. Every class keeps its positions in order. Two
positions that become neighbours in a class when it is joined at length L, and
lie at most L words apart, seed a run: the words between them repeat at once.
No position of a shorter period can lie between them, as it would have been
joined earlier, so every seed has its run's smallest period.

Texts are independent, so Spark spreads them over tasks; a task holds the words
of about two megabytes of text, or of one longer text.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellscope.llm.storage import tell_workers_package
from cellscope.llm.words import Words, hash_words, mix, slices, window_hashes

RUN = "array<struct<start: long, length: long, period: long>>"
_RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _texts_with_repeats(words: Words, width: int) -> np.ndarray:
    """Texts in which some ``width`` words in a row occur twice; no other text holds a run."""
    hashes, at = window_hashes(words, width)
    text = words.text_of_word()[at]
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    return np.unique(text[order[1:]][keys[order[1:]] == keys[order[:-1]]])


def _suffix_ranks(hashes: np.ndarray, text: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``end`` is the place just after the text of each word. Texts never mix: the
    rank by one word puts text before text. Each step sorts only suffixes that
    are still equal to another.
    """
    order = np.lexsort((hashes, text))
    new = np.concatenate([[True], (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])])
    rank = np.empty(len(hashes), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, width = [rank], 1
    while True:
        members = np.bincount(rank, minlength=len(rank))
        open_ = np.flatnonzero(members[rank] > 1)
        if not len(open_):
            return levels
        after = open_ + width
        following = np.where(after < end[open_], rank[np.minimum(after, len(rank) - 1)], -1)
        order = np.lexsort((following, rank[open_]))
        own, following, open_ = rank[open_][order], following[order], open_[order]
        group = np.concatenate([[True], own[1:] != own[:-1]])
        part = group | np.concatenate([[True], following[1:] != following[:-1]])
        place = np.arange(len(own))
        rank = rank.copy()
        rank[open_] = own + place[part][np.cumsum(part) - 1] - place[group][np.cumsum(group) - 1]
        levels.append(rank)
        width *= 2


def _common_prefixes(levels: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``two`` have in common, pair by pair."""
    common, size = np.zeros(len(one), np.int64), len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        inside = np.maximum(a, b) < size
        rank = levels[level]
        same = inside & (rank[np.minimum(a, size - 1)] == rank[np.minimum(b, size - 1)])
        common += same.astype(np.int64) << level
    return common


def _seeds(common: np.ndarray, one: np.ndarray, two: np.ndarray) -> list[tuple[int, int, int]]:
    """Join suffix classes by decreasing common prefix; new neighbours no further apart than it are seeds."""
    classes: dict[int, list[int]] = {}
    seeds = []
    for index in np.argsort(-common, kind="stable"):
        length, a, b = int(common[index]), int(one[index]), int(two[index])
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            # Neighbours in the joined class: a position of the smaller one may lie in between.
            if at and position - large[at - 1] <= length and (not i or small[i - 1] < large[at - 1]):
                seeds.append((large[at - 1], position, length))
            if at < len(large) and large[at] - position <= length and (i + 1 == len(small) or small[i + 1] > large[at]):
                seeds.append((position, large[at], length))
        for position in small:
            large.insert(bisect_left(large, position), position)
            classes[position] = large
    return seeds


def find_runs(words: Words, shortest: int) -> np.ndarray:
    """Rows of text, start, length and period of all runs of ``shortest`` words or more, in that order."""
    least = -(-shortest // 2)
    wanted = np.isin(words.text_of_word(), _texts_with_repeats(words, least))
    place = np.flatnonzero(wanted)
    if not len(place):
        return np.empty((0, 4), np.int64)
    text = words.text_of_word()[place]
    hashes, end = words.hashes[place], np.searchsorted(text, text, side="right")
    levels = _suffix_ranks(hashes, text, end)
    order = np.argsort(levels[-1])
    one, two = order[:-1], order[1:]
    common = _common_prefixes(levels, one, two)
    near = common >= least
    seeds = np.array(_seeds(common[near], one[near], two[near]), np.int64).reshape(-1, 3)
    first, second, common = seeds.T
    start = np.searchsorted(text, text[first])
    extended = (first > start) & (hashes[first - 1] == hashes[second - 1])
    period = second - first
    length = period + common
    keep = ~extended & (length >= np.maximum(shortest, 2 * period))
    runs = np.stack([text[first], first - start, length, period], 1)[keep]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _run_rows(shortest: int):
    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1)):
                column = batch.column(1).slice(a, b - a)
                runs = find_runs(hash_words(column), shortest)
                cuts = np.searchsorted(runs[:, 0], np.arange(b - a + 1))
                collapsed = []
                for i, text in enumerate(column.to_pylist()):
                    # Splitting bytes breaks at the same six characters that end a word.
                    kept = (text or "").encode().split()
                    if cuts[i] < cuts[i + 1]:
                        _, start, length, period = runs[cuts[i]:cuts[i + 1]].T
                        change = np.zeros(len(kept) + 1, np.int64)
                        np.add.at(change, start + period, 1)
                        np.add.at(change, start + length, -1)
                        kept = compress(kept, np.cumsum(change[:-1]) == 0)
                    collapsed.append(b" ".join(kept).decode())
                found = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], fields=list(_RUN_ARROW))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found),
                     pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Every run of at least ``shortest`` words of every text, and the texts without their repeats.

    Returns one row per input row: the id, ``runs`` (start counted in words from
    0, length and smallest period; by start, then period) and ``collapsed``, the
    words outside repeats joined by one space: of each run the first period stays
    unless another run repeats it. NULL and empty texts have no runs and an empty
    collapsed text. Repeated rows and rows without an id stay; other columns are
    not read.
    """
    tell_workers_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _run_rows(shortest), f"id long, runs {RUN}, collapsed string").withColumnRenamed("id", id_col)


def run_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: number of runs, the longest one with its exponent, and digests of all runs and of the collapsed text.

    Of equally long runs the earliest counts, then the one with the smallest
    period. A text without runs has NULLs there; the digests are never NULL.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"),
                                                                r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (found.withColumn("longest", longest).withColumn("lines", lines)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.shortness")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat("lines", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
