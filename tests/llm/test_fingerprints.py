"""Fingerprints: likeness of edited texts, and groups against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from cellscope.llm import simhash


def prose(draw, words):
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 7))) for _ in range(words))


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(2)
    rows = []
    for i in range(40):
        text, other = prose(draw, 200), prose(draw, 200)
        rows.append((i, text, text[:len(text) // 2] + other[:len(text) // 2], (i + 1) % 40))
    rows += [(40, "", "", 41), (41, None, None, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long")
    out = {r["doc_id"]: r for r in simhash.compare_edits(
        simhash.fingerprint_documents(docs, ("doc_id", "next_id"), ("text", "edited_text"))).collect()}
    assert len(out) == 42
    assert all(out[i]["near_edited"] > out[i]["near_next"] for i in range(40))
    assert out[40]["fingerprint"] == out[41]["fingerprint"] == "0" * 32 and out[40]["near_next"] == 1
    assert all(len(r["fingerprint"]) == 32 and 0 <= r["near_next"] <= 1 for r in out.values())


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    prints = [draw.getrandbits(128) for _ in range(60)]
    for base in prints[:30]:
        for _ in range(8):
            near = base
            for bit in draw.sample(range(128), draw.randint(0, 9)):
                near ^= 1 << bit
            prints.append(near)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(i, (signed(p >> 64), signed(p & (1 << 64) - 1))) for i, p in enumerate(prints)]
    frame = spark.createDataFrame([*rows, (None, (0, 0))], "doc_id long, text struct<high: long, low: long>")
    for radius in (3, 6, 7):
        group = list(range(len(prints)))
        for i, one in enumerate(prints):
            for j in range(i):
                if (one ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        for entry_block in (1 << 16, 3):
            monkeypatch.setattr(simhash, "ENTRY_BLOCK", entry_block)
            got = {r["doc_id"]: r["group_id"] for r in simhash.group_fingerprints(frame, radius=radius).collect()}
            assert got == dict(enumerate(group))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y"), (None, "a b", "x"), (2, " \n ", "x")],
                                 "doc_id long, text string, high string")
    prints = simhash.fingerprint_documents(docs)
    assert prints.count() == 4
    assert prints.where("text.high <> 0 OR text.low <> 0").select("text").distinct().count() == 1
    assert {tuple(r) for r in simhash.group_fingerprints(prints).collect()} == {(1, 1), (2, 2)}
    empty = simhash.fingerprint_documents(docs.where(F.lit(False)))
    assert empty.count() == 0 and simhash.group_fingerprints(empty).count() == 0
