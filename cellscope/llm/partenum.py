"""Groups of documents whose word-shingle sets are alike, by PartEnum signatures.

A document is the set of its distinct shingles. Sets of sizes s and t with a
Jaccard similarity of at least J differ in at most k = (s + t)(1 - J)/(1 + J)
shingles. For every pair of neighbouring size bands the shingle domain is cut
into groups of partitions, so many that k differences must leave some group
with at most ``SPARE`` touched partitions. Enumerating the subsets without
``SPARE`` partitions then gives any two linked sets an equal signature.

Equal signatures only name candidates. Small sketches of the sets rule most of them
out, and every link is confirmed on the exact sets. Families of near copies
never appear as all their pairs: each set is compared with one central
partner, and all sets that chains of partners connect are one family. What these
links leave apart is compared with whole families, in blocks: sets outside the
largest linked part of their own family, and sets that may link with another one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellscope.llm.components import components
from cellscope.llm.sorted_rows import shared_rows, whole_runs
from cellscope.llm.storage import Workspace
from cellscope.llm.words import hash_words, mix, slices, window_hashes

# Partitions of a group, and how many of them a subset leaves out.
PARTS, SPARE = 2, 1
# Subsets with few or no shingles are equal in many unlike sets. One group in ROOM is added,
# so that every set can leave out the subsets with fewer shingles than most of its groups hold.
ROOM = 4
# A sketch has a bit per cell, set where an odd number of shingles fall. Two sets differ in at
# least as many shingles as their sketches in bits; with CELLS cells a shingle, in few more.
CELLS, WORD = 2, 64
# Sets of one bucket, and shingles of one family or of the sets asking it, compared at once.
BUCKET_BLOCK, FAMILY_BLOCK = 2048, 1 << 20
# Candidates held by a task before they are given out.
HELD = 1 << 18
# Bits of the table that picks out texts before they are moved: 2 MB, however many ids it marks.
ID_MARKS = 1 << 24


def bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lower ends of the size bands: linked sets lie in one band or in two neighbouring ones."""
    ends = [1, 2]
    while ends[-1] <= largest:
        ends.append(max(ends[-1] + 1, (ends[-1] - 1) * 100 // percent + 1))
    return np.array(ends)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, text after text, and each text's range of them."""
    words = hash_words(column, lower=True)
    hashes, at = window_hashes(words, width)
    owner = words.text_of_word()[at]
    counts = np.diff(words.first)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.first[text]:words.first[text + 1]]
        place = np.searchsorted(owner, text)
        whole = mix(np.array([sum((i + 2) * 0x9E3779B97F4A7C15 * int(h) for i, h in enumerate(own)) % 2**64], np.uint64))
        owner, hashes = np.insert(owner, place, text), np.insert(hashes, place, whole)
    cuts = np.searchsorted(owner, np.arange(len(column) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return (np.concatenate(sets) if sets else hashes), np.cumsum([0] + [len(s) for s in sets])


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray, percent: int, ends: np.ndarray):
    """Signatures of every set and the set each belongs to, for both band pairs that hold the set's size."""
    sizes = np.diff(first)
    band = np.searchsorted(ends, sizes, side="right") - 1
    for step in (0, 1):
        tag = band + step
        differ = 2 * (ends[np.minimum(tag + 1, len(ends) - 1)] - 1) * (100 - percent) // (100 + percent)
        needed = np.where((sizes > 0) & (differ > 0), differ // (SPARE + 1) + 1, 0)
        extra = -(-needed // ROOM)
        groups = needed + extra
        base = np.concatenate([[0], np.cumsum(groups)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        used = groups[owner] > 0
        owner, own = owner[used], hashes[used]
        cell = ((own >> np.uint64(32)) * (groups[owner] * PARTS).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        cell += base[owner] * PARTS
        counts = np.bincount(cell, minlength=base[-1] * PARTS).reshape(-1, PARTS)
        sums = np.zeros(base[-1] * PARTS, np.uint64)
        np.add.at(sums, cell, mix(own))
        sums = sums.reshape(-1, PARTS)
        subsets = [list(s) for s in combinations(range(PARTS), PARTS - SPARE)]
        held = np.stack([counts[:, s].sum(1) for s in subsets], 1)
        group_owner = np.repeat(np.arange(len(sizes)), groups)
        # Linked sets agree in a subset of more than ``extra`` groups, and no more than ``extra``
        # groups hold less than ``full`` in a subset: both sets give out one that they agree in.
        least = held.min(1)
        ranked, split = least[np.lexsort((least, group_owner))], groups > 0
        full = np.zeros(len(sizes), np.int64)
        full[split] = ranked[(base[:-1] + extra)[split]]
        emit = held >= full[group_owner][:, None]
        place = (np.arange(base[-1]) - base[group_owner]) * len(subsets)
        for i, subset in enumerate(subsets):
            seed = mix((place + i).astype(np.uint64) + (tag[group_owner].astype(np.uint64) << np.uint64(40)))
            keep = emit[:, i]
            yield mix(sums[:, subset].sum(1, dtype=np.uint64) + seed)[keep].view(np.int64), group_owner[keep]


def _set_rows(width: int):
    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1)):
                hashes, first = shingle_sets(batch.column(1).slice(a, b - a), width)
                sizes = np.diff(first)
                cells = WORD << np.ceil(np.log2(np.maximum(sizes * CELLS / WORD, 1))).astype(int)
                base = np.concatenate([[0], np.cumsum(cells)])
                cell = np.repeat(base[:-1], sizes) + (hashes & np.repeat(cells - 1, sizes).astype(np.uint64)).astype(np.int64)
                odd = np.packbits(np.bincount(cell, minlength=base[-1]) & 1, bitorder="little")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(set_keys(hashes, first), mask=sizes == 0),
                     pa.array([odd[x:y].tobytes() for x, y in zip(base[:-1] // 8, base[1:] // 8)], pa.binary())],
                    ["id", "n_shingles", "set_key", "sketch"])
    return run


def _signature_rows(width: int, percent: int):
    ends = bands(percent)

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, first = shingle_sets(batch.column(0).slice(a, b - a), width)
                keys = set_keys(hashes, first)
                for signature, owner in signatures(hashes, first, percent, ends):
                    yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(keys[owner])],
                                                     ["signature", "set_key"])
    return run


def _exact_sets(width: int):
    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, first = shingle_sets(batch.column(0).slice(a, b - a), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(hashes, first)),
                     pa.array([hashes[x:y].tobytes() for x, y in zip(first[:-1], first[1:])], pa.binary())],
                    ["set_key", "shingles"])
    return run


def linked(common, one, two, percent: int):
    """Whether sets of sizes ``one`` and ``two`` with ``common`` shared shingles are similar enough."""
    return 100 * common >= percent * (one + two - common)


class Sketches:
    """Sketches of many sets, as rows of 64-bit words, to compare whole lists of pairs at once."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray):
        self.sizes, self.words = sizes, np.array([len(s) // 8 for s in sketches])
        self.tables, self.row = {}, {}
        for words in np.unique(self.words).tolist():
            # Linked sets have sketches of equal length, or one twice as long, whose halves fold onto each other.
            own, longer = np.flatnonzero(self.words == words), np.flatnonzero(self.words == 2 * words)
            rows = np.frombuffer(b"".join([sketches[i] for i in own]), np.uint64).reshape(-1, words)
            halves = np.frombuffer(b"".join([sketches[i] for i in longer]), np.uint64).reshape(-1, 2, words)
            self.tables[words] = np.concatenate([rows, halves[:, 0] ^ halves[:, 1]])
            self.row[words] = np.zeros(len(sizes), np.int64)
            self.row[words][np.concatenate([own, longer])] = np.arange(len(own) + len(longer))

    def maybe_linked(self, one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
        """Whether the sketches allow a link between the sets at ``one`` and those at ``two``."""
        allowed = (self.sizes[one] + self.sizes[two]) * (100 - percent) // (100 + percent)
        maybe = np.abs(self.sizes[one] - self.sizes[two]) <= allowed
        shorter = np.minimum(self.words[one], self.words[two])
        for words in np.unique(shorter[maybe]).tolist():
            at = np.flatnonzero(maybe & (shorter == words))
            table, row = self.tables[words], self.row[words]
            step = max(1, (1 << 20) // words)
            for part in (at[i:i + step] for i in range(0, len(at), step)):
                differ = np.bitwise_count(table[row[one[part]]] ^ table[row[two[part]]]).sum(1, dtype=np.int64)
                maybe[part] = differ <= allowed[part]
        return maybe


def _likely_partners(percent: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                sizes = np.concatenate([batch.column(2).to_numpy(), batch.column(3).to_numpy()])
                sketches, one = batch.column(4).to_pylist() + batch.column(5).to_pylist(), np.arange(batch.num_rows)
                likely = Sketches(sketches, sizes).maybe_linked(one, one + batch.num_rows, percent)
                yield batch.select([0, 1]).filter(pa.array(likely))
    return run


def _candidates(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["set_key", "family"])


def _foreign_families(percent: int):
    """Sets and the other families they may link with, from rows sorted by bucket and block pair."""
    def run(batches):
        for table in whole_runs(batches, 3):
            bucket = np.stack([table.column(i).to_numpy() for i in range(3)], 1)
            key, family, size = (table.column(i).to_numpy() for i in range(3, 6))
            sketches = Sketches(table.column(6).to_pylist(), size)
            found, near = np.empty((0, 2), np.int64), np.arange(len(key))
            fresh, waiting = [], 0
            for gap in range(1, len(key)):
                near = near[near + gap < len(key)]
                near = near[(bucket[near] == bucket[near + gap]).all(1)]
                if not len(near):
                    break
                one = near[family[near] != family[near + gap]]
                two = one + gap
                maybe = sketches.maybe_linked(one, two, percent)
                one, two = one[maybe], two[maybe]
                fresh += [np.stack([key[one], family[two]], 1), np.stack([key[two], family[one]], 1)]
                waiting += 2 * len(one)
                if waiting > HELD:
                    found, fresh, waiting = np.unique(np.concatenate([found, *fresh]), axis=0), [], 0
                    if len(found) > HELD:
                        yield _candidates(found)
                        found = found[:0]
            yield _candidates(np.unique(np.concatenate([found, *fresh]), axis=0))
    return run


def _links_with_block(percent: int):
    """Compare every asking set with a block of a family's members.

    All matches count, since members need not be linked with each other. Only
    links that join two groups of the block are given out, fewer than it has sets.
    """
    def run(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(asking):
            sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
            sizes = np.array([len(s) for s in sets])
            pool, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(pool, kind="stable")
            pool, owner = pool[order], owner[order]
            keys = members["set_key"].to_numpy()
            nodes, place = np.unique(np.concatenate([keys, asking["asking"]]), return_inverse=True)
            group, place, asked = np.arange(len(nodes)), place[:len(keys)], place[len(keys):]
            for key, node, held in zip(asking["asking"], asked, asking["asking_shingles"]):
                own = np.frombuffer(held, np.uint64)
                low, high = np.searchsorted(pool, own), np.searchsorted(pool, own, side="right")
                count = high - low
                hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owner[hits], minlength=len(sets))
                match = np.flatnonzero(linked(common, sizes, len(own), percent))
                match = match[group[place[match]] != group[node]]
                if len(match):
                    joined, at = np.unique(group[place[match]], return_index=True)
                    found += [(key, other) for other in keys[match[at]]]
                    group[np.isin(group, joined)] = group[node]
        return pd.DataFrame(found, columns=["one", "two"]).astype("int64")
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct shingles of ``width`` words, lower-cased
    in A-Z; a shorter text is one shingle. Texts without words, NULL included,
    have empty sets and no links. Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Repeated rows stay; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "similar-documents")
    ids, texts = F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    rows = work.save(docs.select(ids, texts).mapInArrow(
        _set_rows(width), "id long, n_shingles long, set_key long, sketch binary"))
    classes = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))

    shared = work.save(docs.select(texts)
                       .mapInArrow(_signature_rows(width, percent), "signature long, set_key long")
                       .repartition("signature").sortWithinPartitions("signature", "set_key")
                       .mapInArrow(shared_rows, "signature long, set_key long"))
    known = work.save(classes.join(shared.select("set_key").distinct(), "set_key"))
    partners = work.save(_partners(shared, known, percent))
    reach = components(work, partners).toDF("set_key", "family")
    families = work.save(known.join(reach, "set_key", "left").withColumn("family", F.coalesce("family", "set_key")))
    asking = work.save(_asking(shared, families, percent))

    members = families.select("family", "set_key", "size")
    asked = members.join(asking.select("family").distinct(), "family", "left_semi").select("set_key")
    wanted = work.save(partners.select(F.explode(F.array("set_key", "partner")).alias("set_key")).union(asking.select("set_key"))
                       .union(asked).distinct().join(known, "set_key").select(F.col("first_id").alias("id")))
    sets = work.save(_maybe_wanted(docs.select(ids, texts), wanted).join(wanted, "id", "left_semi").select("text")
                     .mapInArrow(_exact_sets(width), "set_key long, shingles binary"))

    selves = known.join(partners.select(F.col("partner").alias("set_key")).distinct(), "set_key", "left_semi")
    sizes = known.select("set_key", "size")
    close = work.save(_links(partners.toDF("set_key", "family"), selves.select(F.col("set_key").alias("family"), "set_key", "size"),
                             sizes, sets, percent))
    more = _links(asking.union(_astray(work, families, partners, close)), members, sizes, sets, percent)
    nodes = components(work, close.union(more)).withColumnRenamed("node", "set_key")
    for table in (shared, sets):
        work.drop(table)

    reached = classes.select("set_key", "first_id").join(nodes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = reached.join(smallest, "component").select("set_key", "component_id")
    return (rows.join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                  percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar documents.

    Rows that repeat an id are one document and stay or go together. Rows
    without an id belong to no group and stay.
    """
    groups = similar_documents(docs, id_col, text_col, width, percent)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti") \
        .select(*docs.columns)


def _maybe_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` in ``wanted``, and a few others: most texts that a join would drop need not be moved for it."""
    mark = F.pmod(F.xxhash64("id"), F.lit(ID_MARKS))
    marks = wanted.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("marks"))
    bit = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket")
            .where(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(*rows.columns))


def _partners(shared: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """For each set the most central set of its buckets, where the sketches allow a link."""
    crowd = shared.groupBy("signature").agg(F.count("*").alias("n"))
    central = shared.join(crowd, "signature").groupBy("set_key").agg(F.sum("n").alias("weight"))
    hubs = (shared.join(central, "set_key").groupBy("signature")
            .agg(F.max_by("set_key", F.struct("weight", "set_key")).alias("partner")))
    best = (shared.join(hubs, "signature").where("set_key <> partner").groupBy("set_key", "partner").count()
            .groupBy("set_key").agg(F.max_by("partner", F.struct("count", "partner")).alias("partner")))
    other = known.select(F.col("set_key").alias("partner"), F.col("size").alias("partner_size"),
                         F.col("sketch").alias("partner_sketch"))
    return (best.join(known, "set_key").join(other, "partner")
            .select("set_key", "partner", "size", "partner_size", "sketch", "partner_sketch")
            .mapInArrow(_likely_partners(percent), "set_key long, partner long"))


def _astray(work: Workspace, families: DataFrame, partners: DataFrame, close: DataFrame) -> DataFrame:
    """Sets outside the largest part of their family that confirmed links hold together, with that family."""
    parts = components(work, close).toDF("set_key", "part")
    ends = partners.select(F.explode(F.array("set_key", "partner")).alias("set_key")).distinct()
    placed = work.save(families.join(ends, "set_key").join(parts, "set_key", "left")
                       .select("set_key", "family", F.coalesce("part", "set_key").alias("part")))
    largest = (placed.groupBy("family", "part").count()
               .groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("largest")))
    return placed.join(largest, "family").where("part <> largest").select("set_key", "family")


def _asking(shared: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Sets and other families with which they share a signature and may link."""
    labelled = shared.join(families.select("set_key", "family"), "set_key")
    # Alike sets share many signatures: of buckets holding the same sets, one is enough.
    mixed = (labelled.groupBy("signature").agg(F.count("*").alias("n"), F.min("family").alias("a"), F.max("family").alias("b"),
                                               F.bit_xor(F.xxhash64("set_key")).alias("content"))
             .where("a <> b").groupBy("n", "content", "a", "b").agg(F.min("signature").alias("signature"))
             .select("signature", F.ceil(F.col("n") / BUCKET_BLOCK).cast("int").alias("blocks")))
    # Sketches are many times as wide as signatures: only sets of the chosen buckets take theirs along.
    spread = (labelled.join(mixed, "signature").join(families.select("set_key", "size", "sketch"), "set_key")
              .withColumn("own", F.pmod(F.hash("set_key"), "blocks"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("signature", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"),
                      "set_key", "family", "size", "sketch"))
    bucket = ("signature", "one", "two")
    return (spread.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInArrow(_foreign_families(percent), "set_key long, family long").distinct())


def _links(asking: DataFrame, members: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links of asking sets with members of the families they ask.

    Large families and crowds of asking sets are both cut into blocks, which meet pairwise.
    """
    crowds = (asking.join(sizes, "set_key").groupBy("family")
              .agg(F.ceil(F.sum("size") / FAMILY_BLOCK).cast("int").alias("crowds")))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / FAMILY_BLOCK).cast("int").alias("blocks"))
    plan = blocks.join(crowds, "family")
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    held = (members.join(plan, "family").withColumn("block", F.pmod(F.hash("set_key"), "blocks")).withColumn("crowd", every("crowds"))
            .join(sets, "set_key").select("family", "block", "crowd", "set_key", "shingles"))
    questions = (asking.join(plan, "family").withColumn("crowd", F.pmod(F.hash("set_key"), "crowds"))
                 .withColumn("block", every("blocks")).join(sets, "set_key")
                 .select("family", "block", "crowd", "set_key", "shingles")
                 .toDF("asked", "asked_block", "asked_crowd", "asking", "asking_shingles"))
    return (held.groupBy("family", "block", "crowd").cogroup(questions.groupBy("asked", "asked_block", "asked_crowd"))
            .applyInPandas(_links_with_block(percent), "one long, two long"))
