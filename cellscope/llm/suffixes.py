"""Passages repeated across documents, by sparse suffix arrays.

Of all suffixes of the corpus only those at minimisers stay: in every window
of ``min_words`` words, the run of half that length with the smallest hash.
Equal windows choose equal suffixes, so sorting the kept ones by their
leading words brings every repeated passage together, and comparing
neighbours finds it. The matches are then extended left and right: each full
window around a matched suffix is sorted and compared in turn, so the
reported spans are exactly the words of windows found in several documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cellscope.llm.sorted_rows import shared_rows
from cellscope.llm.storage import Workspace
from cellscope.llm.words import hash_words, slices, text_buffer, window_hashes


def _moving_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _windows(column: pa.Array, min_words: int):
    """Every window of ``min_words`` words: its text, first word, hash and the hash of its minimiser."""
    words = hash_words(column)
    whole, at = window_hashes(words, min_words)
    lead = min_words // 2
    if not len(at):
        return words, at, at, whole, whole
    hashes, starts = window_hashes(words, lead)
    spread = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    spread[starts] = hashes
    text = words.text_of_word()[at]
    return words, text, at - words.first[text], whole, _moving_minimum(spread, min_words - lead + 1)[at]


def _suffix_rows(min_words: int):
    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1)):
                _, text, _, _, lead = _windows(batch.column(1).slice(a, b - a), min_words)
                new = np.concatenate([[True], (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])])[:len(lead)]
                ids = batch.column(0).slice(a, b - a).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(lead[new].view(np.int64)), pa.array(ids[text[new]])],
                                                 ["signature", "set_key"])
    return run


def _window_rows(min_words: int):
    """Hashes and places of the windows around suffixes that other documents share."""
    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1)):
                _, text, place, whole, lead = _windows(batch.column(1).slice(a, b - a), min_words)
                matched = batch.column(2).slice(a, b - a)
                known = matched.flatten().to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(b - a), matched.value_lengths().to_numpy(zero_copy_only=False))
                keep = np.zeros(len(text), bool)
                cuts, known_cuts = np.searchsorted(text, np.arange(b - a + 1)), np.searchsorted(owner, np.arange(b - a + 1))
                for i in range(b - a):
                    keep[cuts[i]:cuts[i + 1]] = np.isin(lead[cuts[i]:cuts[i + 1]].view(np.int64),
                                                        known[known_cuts[i]:known_cuts[i + 1]])
                ids = batch.column(0).slice(a, b - a).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(whole[keep].view(np.int64)), pa.array(ids[text[keep]]),
                                                  pa.array(place[keep].astype(np.int32))], ["window", "id", "place"])
    return run


def _repeats(batches):
    """Of rows sorted by window, id and place: those whose window another document has, with the first such document.

    The first holder's places in the current window are held, each once, and
    given out when another document follows; then ``first_id`` equals their own id.
    """
    head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        window, ids, place = (batch.column(i).to_numpy() for i in range(3))
        if head is not None:
            window, ids, place = (np.concatenate(c) for c in zip(head, (window, ids, place)))
        start = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        origin = np.repeat(start, np.diff(np.append(start, len(window))))
        shared = np.logical_or.reduceat(ids != ids[origin], start)
        rows = np.flatnonzero(np.repeat(shared, np.diff(np.append(start, len(window)))))
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(place[rows].astype(np.int32)),
                                          pa.array(ids[origin[rows]])], ["id", "place", "first_id"])
        # Once another document was seen, the first row alone tells the first holder.
        held = place[start[-1]:start[-1] + 1] if shared[-1] else np.unique(place[start[-1]:])
        head = np.repeat(window[-1:], len(held)), np.repeat(ids[start[-1]], len(held)), held


def _spans(min_words: int):
    """Join the windows of each document into spans."""
    def run(batches):
        for batch in batches:
            out = []
            for key, hits in zip(batch.column(0).to_pylist(), batch.column(1)):
                hits = hits.values
                place, first = hits.field("place").to_numpy(), hits.field("first_id").to_numpy()
                for kept in (True, False):
                    own = (first == key) == kept
                    at, order = np.unique(place[own], return_index=True)
                    source = first[own][order]
                    if len(at):
                        cut = np.concatenate([[0], np.flatnonzero(np.diff(at) > min_words) + 1])
                        last = np.append(cut[1:], len(at)) - 1
                        lowest = np.minimum.reduceat(source, cut)
                        out += zip([key] * len(cut), at[cut], at[last] + min_words - at[cut], lowest, [kept] * len(cut))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
                ["id", "first_word", "n_words", "first_id", "kept"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Every span of words made of ``min_words``-word windows that several documents hold.

    Returns the id, ``first_word`` (counted from 0), ``n_words``, ``first_id``
    (the smallest id holding a window of the span) and ``kept``: True where
    this document is the first holder, at each of its places, False for copies in
    later documents. Repeats inside
    one document alone, rows that repeat an id included, give no rows; nor do
    shorter texts, NULL texts and rows without an id.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    matched = (texts.mapInArrow(_suffix_rows(min_words), "signature long, set_key long")
               .repartition("signature").sortWithinPartitions("signature", "set_key")
               .mapInArrow(shared_rows, "signature long, set_key long")
               .groupBy(F.col("set_key").alias("id")).agg(F.collect_set("signature").alias("suffixes")))
    repeats = (texts.join(matched, "id").select("id", "text", "suffixes")
               .mapInArrow(_window_rows(min_words), "window long, id long, place int")
               .repartition("window").sortWithinPartitions("window", "id", "place")
               .mapInArrow(_repeats, "id long, place int, first_id long"))
    spans = (repeats.groupBy("id").agg(F.collect_list(F.struct("place", "first_id")).alias("hits"))
             .mapInArrow(_spans(min_words), "id long, first_word long, n_words long, first_id long, kept boolean"))
    return work.save(spans).withColumnRenamed("id", id_col)


def _without_spans(place: int):
    """Cut the word spans in the last column out of the texts in column ``place``; drop rows left without words."""
    def run(batches):
        for batch in batches:
            texts, spans = batch.column(place), batch.column(batch.num_columns - 1)
            cut, keep, shorter = spans.is_valid(), np.ones(batch.num_rows, bool), []
            for i in np.flatnonzero(cut.to_numpy(zero_copy_only=False)):
                text = texts.slice(i, 1)
                words, raw = hash_words(text), text_buffer(text)[0]
                drop, gone = np.zeros(len(raw) + 1, np.int64), np.zeros(len(words.starts) + 1, np.int64)
                for span in spans[i].as_py():
                    first, last = span["first_word"], span["first_word"] + span["n_words"]
                    drop[words.starts[first]] += 1
                    drop[words.starts[last] if last < len(words.starts) else len(raw)] -= 1
                    gone[first] += 1
                    gone[last] -= 1
                shorter.append(raw[np.cumsum(drop[:-1]) == 0].tobytes().decode())
                keep[i] = (np.cumsum(gone[:-1]) == 0).any()
            columns = batch.columns[:-1]
            columns[place] = pc.replace_with_mask(texts, cut, pa.array(shorter, texts.type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep))
    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but its first holder.

    The first holder keeps the passage at each of its places. A document left without any word by
    the cuts is dropped; all others stay, rows without an id or text included,
    as do the columns and their order.
    """
    spans = (repeated_passages(docs, id_col, text_col, min_words).where("NOT kept")
             .groupBy(F.col(id_col).alias("span_id")).agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans")))
    place, key = docs.columns.index(text_col), docs.columns.index(id_col)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return (plain.join(spans, F.col(f"c{key}") == F.col("span_id"), "left").drop("span_id")
            .mapInArrow(_without_spans(place), plain.schema).toDF(*docs.columns))
