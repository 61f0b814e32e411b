"""Near-duplicate groups and repeated passages against brute force over small made-up texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cellscope.llm import partenum, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component_id string"


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None, str | None]]:
    """Random words: families of edited copies, exact copies, short, empty and NULL texts, and a shared passage."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A b c D", "a b c d e"]
    for _ in range(6):
        base = [word() for _ in range(draw.choice([12, 40, 150]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
        texts.append(" ".join(base))
    for _ in range(12):
        texts.append("\n".join([" ".join(word() for _ in range(30)), passage, " ".join(word() for _ in range(20))]))
    texts.append(" ".join(word() for _ in range(5000)))
    return [(3 * i + 1, t, "clashing name") for i, t in enumerate(texts)]


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rows = made_up_texts()
    sets = {i: shingles(t, width) for i, t, _ in rows}
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    got = partenum.similar_documents(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(sets[i]), smallest[i]) for i in sets}
    assert any(smallest[i] != i for i in sets)


def test_unlike_sets_share_hardly_any_signatures():
    draw = np.random.default_rng(3)
    sizes = draw.integers(250, 350, 500)
    hashes = draw.integers(0, 2**64, sizes.sum(), np.uint64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    found = np.concatenate([s for s, _ in partenum.signatures(hashes, first, 80, partenum.bands(80))])
    assert len(np.unique(found)) > 0.99 * len(found) > 0


def test_sketches_tell_half_alike_sets_from_near_copies():
    # Made-up words: one text, a near copy, and a text that shares two thirds of its words.
    words = [f"w{i}" for i in range(3000)]
    texts = [words[:2000], words[:1950] + words[2900:2950], words[:1330] + words[2000:2670]]
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1, 2]), pa.array([" ".join(t) for t in texts])], ["id", "text"])
    rows = next(partenum._set_rows(5)([batch]))
    sketches = partenum.Sketches(rows.column(3).to_pylist(), rows.column(1).to_numpy())
    assert sketches.maybe_linked(np.array([0, 0]), np.array([1, 2]), 80).tolist() == [True, False]


def test_chains_of_revisions_stay_whole(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    rows = []
    for chain in range(12):
        words = [word() for _ in range(1000)]
        for step in range(12):
            rows.append((100 * chain + step, " ".join(words), None))
            for at in draw.sample(range(1000), 8):
                words[at] = word()
    draw.shuffle(rows)
    got = partenum.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i // 100 * 100 for i, _, _ in rows}


def test_repeated_passages_equal_brute_force(spark):
    rows = made_up_texts(2)
    words = {i: WORD.findall(t or "") for i, t, _ in rows}
    holders = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            holders[tuple(w[k:k + 50])].add(i)
    wanted = {(i, k + j) for i, w in words.items() for k in range(len(w) - 49) for j in range(50)
              if min(holders[tuple(w[k:k + 50])]) != i}
    docs = spark.createDataFrame(rows, SCHEMA)
    spans = suffixes.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in spans if not r["kept"] for j in range(r["n_words"])} == wanted
    assert {r["first_id"] for r in spans if not r["kept"]} <= {r["doc_id"] for r in spans if r["kept"]}
    left = suffixes.drop_repeated_passages(docs)
    assert left.columns == docs.columns
    kept = {r["doc_id"]: WORD.findall(r["text"] or "") for r in left.collect()}
    for i, w in words.items():
        rest = [x for k, x in enumerate(w) if (i, k) not in wanted]
        assert kept.get(i, []) == rest


@pytest.mark.parametrize("rows_a_batch", [1, 7, 10000])
def test_passage_twice_in_its_first_holder(spark, rows_a_batch):
    passage, apart = (" ".join(f"{w}{i}" for i in range(60)) for w in ("same", "other"))
    rows = [(1, f"{passage} {apart} {passage}", None), (2, passage, None), (3, f"{apart[::-1]} {apart[::-1]}", None)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
    try:
        spans = suffixes.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((r["doc_id"], r["first_word"], r["n_words"], r["first_id"], r["kept"]) for r in spans) == [
        (1, 0, 60, 1, True), (1, 120, 60, 1, True), (2, 0, 60, 1, False)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert partenum.similar_documents(empty).count() == 0
    assert suffixes.repeated_passages(empty).count() == 0
    assert partenum.one_per_group(empty).columns == empty.columns


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (9, None, "z")], SCHEMA)
    assert sorted(r["doc_id"] for r in partenum.one_per_group(docs).collect()) == [2, 9]


def test_sketches_are_not_moved_with_every_signature(spark):
    shared = spark.createDataFrame([(1, 1), (1, 2)], "signature long, set_key long")
    families = spark.createDataFrame([(1, 1, 9, b"\x01"), (2, 2, 9, b"\x01")],
                                     "set_key long, family long, size long, sketch binary")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        plan = partenum._asking(shared, families, 80)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(limit, before)
    moved = [below for line, below in zip(plan, plan[1:]) if re.search(r"Exchange hashpartitioning\(signature#\d+L, \d+\), ENSURE", line)]
    assert moved and not any("sketch" in below for below in moved)


def test_texts_without_a_likely_partner_are_not_moved(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "'made up' AS text").union(spark.sql("SELECT CAST(NULL AS BIGINT), 'made up'"))
    wanted = spark.range(-5000, 5000, 100)
    left = [r["id"] for r in partenum._maybe_wanted(rows, wanted).collect()]
    assert {r["id"] for r in wanted.collect()} <= set(left) and len(left) < 110
    assert partenum._maybe_wanted(rows, wanted.limit(0)).count() == 0
