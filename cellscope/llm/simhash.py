"""Document fingerprints by SimHash, and groups of documents whose fingerprints are close.

Every term of a text votes with its weight on each of 128 bits: for the bit
where the term's hash has a one, against it where it has a zero. Texts that
share most of their terms get fingerprints that differ in few bits.

To find all fingerprints within a Hamming radius, the bits are cut into
``BLOCKS`` blocks. At most radius of them can differ, so two close fingerprints
agree in the others. For every choice of that many blocks there is one table of
the fingerprints with the chosen blocks moved to the front, sorted by them:
close fingerprints stand side by side in at least one table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cellscope.llm.components import components
from cellscope.llm.sorted_rows import whole_runs
from cellscope.llm.storage import Workspace, tell_workers_package
from cellscope.llm.words import Words, hash_words, mix, slices, window_hashes

BITS = 128
BLOCKS = 8
# Fingerprints of one table entry that meet in one task.
ENTRY_BLOCK = 1 << 16
# Votes of a few terms are added in single bytes: TOGETHER terms of weight MOST_WEIGHT at most.
TOGETHER, MOST_WEIGHT = 16, 15
_VOTES = 1 << 16
_HASH_BITS = np.uint64(44)
# The bits of every byte value, one in each byte of a long.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).copy().view(np.uint64)[:, 0]


def _terms(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of every text, text after text: text, hash and weight.

    Terms are runs of ``width`` words, or single words where a text has fewer. A
    term weighs as many votes as its count has binary digits, so that repeated
    lines do not drown the rest.
    """
    hashes, at = window_hashes(words, width)
    owner = words.text_of_word()
    short = (np.diff(words.first) < width)[owner]
    texts = np.concatenate([owner[at], owner[short]]).astype(np.uint64)
    keys = np.sort(texts << _HASH_BITS | np.concatenate([hashes, words.hashes[short]]) >> np.uint64(20))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    digits = np.frexp(np.diff(np.append(new, len(keys))))[1]
    return (keys[new] >> _HASH_BITS).astype(np.int64), keys[new], np.minimum(digits, MOST_WEIGHT).astype(np.uint64)


def fingerprints(column: pa.Array, width: int) -> np.ndarray:
    """Two 64-bit halves of the fingerprint of every text; a text without words has all bits zero."""
    text, keys, weight = _terms(hash_words(column), width)
    votes, total = np.zeros((len(column), BITS)), np.bincount(text, weights=weight, minlength=len(column))
    hashes = keys & np.uint64((1 << 44) - 1)
    for at in range(0, len(text), _VOTES):
        part = slice(at, at + _VOTES)
        owner = text[part]
        halves = np.stack([mix(hashes[part]), mix(hashes[part] ^ np.uint64(0x5DEECE66D1234567))], 1)
        spread = _SPREAD[halves.view(np.uint8)] * weight[part, None]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        within = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        groups = np.flatnonzero(within % TOGETHER == 0)
        few = np.add.reduceat(spread, groups, axis=0).view(np.uint8)
        votes[owner[first]] += np.add.reduceat(few, np.searchsorted(groups, first), axis=0, dtype=np.int64)
    return np.packbits(2 * votes > total[:, None], axis=1).view(np.int64)


def _fingerprint_rows(texts: int, width: int):
    """Replace the last ``texts`` columns by fingerprints."""
    def run(batches):
        for batch in batches:
            kept = batch.num_columns - texts
            prints = []
            for column in batch.columns[kept:]:
                halves = [fingerprints(column.slice(a, b - a), width) for a, b in slices(column)] or [np.empty((0, 2), np.int64)]
                prints.append(pa.StructArray.from_arrays([pa.array(half) for half in np.concatenate(halves).T.copy()], ["high", "low"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *prints], batch.schema.names)
    return run


def fingerprint_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_cols: tuple[str, ...] = ("text",),
                          width: int = 3) -> DataFrame:
    """The columns ``keep``, and the fingerprint of every whole text in ``text_cols`` in its place.

    A fingerprint is a struct of two longs, ``high`` and ``low``. Terms are runs
    of ``width`` words, or single words in shorter texts. Equal texts have equal fingerprints; NULL texts and
    texts without words have all bits zero. Every input row gives one row,
    repeated rows and rows without an id included.
    """
    tell_workers_package(docs.sparkSession)
    kept = docs.select(*keep, *[F.col(c).cast("string").alias(c) for c in text_cols])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:len(keep)]]
    return kept.mapInArrow(_fingerprint_rows(len(text_cols), width),
                           ", ".join(fields + [f"`{c}` struct<high: long, low: long>" for c in text_cols]))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{fingerprint}.{half}"), 16, "0") for half in ("high", "low")]))


def likeness(one: str, two: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    differ = sum(F.bit_count(F.col(f"{one}.{half}").bitwiseXOR(F.col(f"{two}.{half}"))) for half in ("high", "low"))
    return 1 - differ / BITS


def _table_rows(radius: int):
    """Every fingerprint once in each table, with a key made of the table and its leading blocks."""
    width = 16
    tables = list(combinations(range(BLOCKS), BLOCKS - radius))

    def run(batches):
        for batch in batches:
            halves = np.stack([batch.column(i).to_numpy() for i in (1, 2)], 1).view(np.uint64)
            blocks = np.stack([halves[:, b // 4] >> np.uint64(width * (b % 4)) & np.uint64(0xFFFF) for b in range(BLOCKS)], 1)
            for number, chosen in enumerate(tables):
                key = np.full(len(blocks), number, np.uint64)
                for b in chosen:
                    # Two blocks fit beside the table's number; more are hashed together.
                    key = key << np.uint64(width) | blocks[:, b] if len(chosen) <= 2 else mix(key ^ blocks[:, b] << np.uint64(20))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns], ["entry", "id", "high", "low"])
    return run


def _close_links(high: np.ndarray, low: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links that connect all fingerprints joined by chains of close ones.

    Each reached fingerprint is compared with those not yet reached, so a
    crowd of near copies takes a few passes, not all its pairs.
    """
    left, links = np.arange(len(high)), []
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for node in reached.pop():
                close = np.bitwise_count(high[left] ^ high[node]) + np.bitwise_count(low[left] ^ low[node]) <= radius
                if close.any():
                    links.append(np.stack([np.full(close.sum(), node), left[close]], 1))
                    reached.append(left[close])
                    left = left[~close]
                if not len(left):
                    break
    return links


def _entry_links(radius: int):
    def run(batches):
        for table in whole_runs(batches, 3):
            key = np.stack([table.column(i).to_numpy() for i in range(3)], 1)
            ids, high, low = table.column(3).to_numpy(), *(table.column(i).to_numpy().view(np.uint64) for i in (4, 5))
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(1)]))
            ends = np.append(starts[1:], len(key))
            found = [np.empty((0, 2), np.int64)]
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += [ids[a:b][link] for link in _close_links(high[a:b], low[a:b], radius)]
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["one", "two"])
    return run


def group_fingerprints(prints: DataFrame, id_col: str = "doc_id", print_col: str = "text", radius: int = 6) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``radius`` bits (0 to 7).

    ``prints`` comes from :func:`fingerprint_documents`. Returns one row per id with
    ``group_id``, the smallest id reachable. Rows without an id are left out;
    an id repeated with several fingerprints takes the smallest of their groups.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    work = Workspace(prints.sparkSession, "fingerprints")
    rows = work.save(prints.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), f"{print_col}.high", f"{print_col}.low"))
    classes = work.save(rows.groupBy("high", "low").agg(F.min("id").alias("id")).select("id", "high", "low"))
    entries = work.save(classes.mapInArrow(_table_rows(radius), "entry long, id long, high long, low long"))
    crowded = (entries.groupBy("entry").agg(F.ceil(F.count("*") / ENTRY_BLOCK).cast("int").alias("blocks"))
               .where("blocks > 1"))
    # Crowded entries are cut into blocks that meet pairwise.
    own = F.coalesce(F.pmod(F.hash("id"), "blocks"), F.lit(0))
    met = (entries.join(crowded, "entry", "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
           .select("entry", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "id", "high", "low"))
    place = ("entry", "left", "right")
    links = (met.repartition(*place).sortWithinPartitions(*place).mapInArrow(_entry_links(radius), "one long, two long"))
    nodes = components(work, links).withColumnRenamed("node", "first_id")
    named = (classes.withColumnRenamed("id", "first_id").join(nodes, "first_id", "left")
             .select("high", "low", F.coalesce("component", "first_id").alias("group_id")))
    return (rows.join(named, ["high", "low"]).groupBy("id").agg(F.min("group_id").alias("group_id"))
            .withColumnRenamed("id", id_col))


def compare_edits(prints: DataFrame, id_col: str = "doc_id", text_col: str = "text", edited_col: str = "edited_text",
                  next_col: str = "next_id") -> DataFrame:
    """How alike each text is to its edited version and to another document, by their fingerprints.

    ``prints`` comes from :func:`fingerprint_documents` with both texts; ids are
    unique. Adds both fingerprints as text, ``near_edited``, ``near_next``
    (likeness to the document that ``next_col`` names) and ``group_id``, which
    documents with close fingerprints share.
    """
    kept = [c for c in prints.columns if c not in (text_col, edited_col, next_col)]
    following = prints.select(F.col(id_col).alias(next_col), F.col(text_col).alias("next_print"))
    return (prints.join(following, next_col).join(group_fingerprints(prints, id_col, text_col), id_col)
            .select(*kept, as_text(text_col).alias("fingerprint"), as_text(edited_col).alias("edited_fingerprint"),
                    likeness(text_col, edited_col).alias("near_edited"), likeness(text_col, "next_print").alias("near_next"),
                    "group_id"))
