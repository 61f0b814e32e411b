"""Every corpus operator over NULLs in all columns, repeated rows, ties, a very long text and clashing column names."""

from collections import Counter

import pytest

from cellscope.llm import byte_cnn, compression, divergence, mixing, packing, partenum, ring, suffixes, tokens

# Columns named like those that the operators use inside, besides the documents' own.
CLASHING = ("id", "part", "size", "rank", "slice", "start", "length", "shorter", "spans", "set_key", "component_id", "taken",
            "held_out", "predicted", "toxic", "quality", "shard", "slot", "kept", "n_words", "_label")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
PASSAGE = " ".join(f"word{i}" for i in range(70))


@pytest.fixture(scope="module")
def odd(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, PASSAGE, "en", "a"), (1, PASSAGE, "en", "a"), (2, PASSAGE, None, None), (3, f"{other} {PASSAGE}", "en", "b"),
            (3, f"{other} {PASSAGE}", "en", "b"), (None, PASSAGE, "en", "a"), (None, None, None, None), (4, None, "en", "b"),
            (5, "", "xx", "b"), (6, "lone " * 300_000, "en", "a"), (7, "x" * 1_000_000, "en", None)]
    return spark.createDataFrame([r + ("clash",) * len(CLASHING) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1), (3, 0, 1), (None, 1, 1), (99, 1, 0)],
                                 "doc_id long, quality int, toxic int")


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


ALL = [1, 1, 2, 3, 3, 4, 5, 6, 7, None, None]


def test_row_wise_operators_return_every_row(odd, labels):
    assert ids(divergence.judge_documents(odd)) == ALL
    assert ids(byte_cnn.score_quality(odd, labels)) == ALL
    assert ids(compression.score_toxicity(odd, labels)) == ALL
    assert ids(mixing.mix_sources(odd)) == ALL
    assert ids(ring.assign_shards(odd.select("doc_id", "lang"), "doc_id", shards=3)) == ALL
    pieces = packing.pack_documents(odd, tokens.default_vocabulary()).where("start = 0")
    assert ids(pieces) == ALL


def test_similar_documents_keep_every_row(odd):
    groups = partenum.similar_documents(odd)
    assert ids(groups) == ALL
    found = {r["doc_id"]: r["component_id"] for r in groups.where("doc_id IS NOT NULL").collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7}


def test_filtering_stages_keep_rows_without_id_and_all_columns(odd, labels):
    left = partenum.one_per_group(odd)
    assert left.columns == odd.columns and ids(left) == [1, 1, 3, 3, 4, 5, 6, 7, None, None]
    clean = compression.drop_toxic(odd, labels)
    assert clean.columns == odd.columns


def test_mixing_copies_every_row_by_itself(odd):
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    taken = mixing.mix_sources(odd).where("size > 0").collect()
    copies = Counter()
    for r in taken:
        copies[r["doc_id"]] += int(r["taken"] / r["size"] + 0.5)
    assert Counter(ids(mixed)) == +copies
    rows = [(i, "word " * 40, "a") for i in [None] * 30 + [7] * 30 + list(range(100, 140))]
    alike = mixing.mixed_documents(odd.sparkSession.createDataFrame(rows, "doc_id long, text string, source string"))
    found = Counter("none" if i is None else "hot" if i == 7 else "other" for i in ids(alike))
    assert abs(found["none"] - 30) <= 1 and abs(found["hot"] - 30) <= 1 and abs(found["other"] - 40) <= 1


def test_repeated_passages_are_cut_once(odd):
    left = suffixes.drop_repeated_passages(odd)
    assert left.columns == odd.columns
    texts = sorted((r["doc_id"], len((r["text"] or "").split())) for r in left.where("doc_id IS NOT NULL").collect())
    assert texts == [(1, 70), (1, 70), (3, 60), (3, 60), (4, 0), (5, 0), (6, 300_000), (7, 1)]
    assert left.where("doc_id IS NULL").count() == 2
