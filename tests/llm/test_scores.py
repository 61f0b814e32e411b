"""Classifiers by held-out accuracy and quality rules by brute force, over made-up texts."""

import random
import re
from collections import Counter

import pytest

from cellscope.llm import byte_cnn, compression, divergence

DOCS = "doc_id long, text string, lang string, score string"


def labelled_texts(count: int = 400, seed: int = 3):
    """Made-up prose; a quarter holds mild insults, another quarter is broken up by signs."""
    draw = random.Random(seed)
    prose = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(count):
        words = draw.choices(prose, k=draw.randint(30, 200))
        toxic, good = i % 4 == 0, i % 4 != 1
        if toxic:
            for at in range(0, len(words), 12):
                words[at] = draw.choice(["numbskull", "dimwit", "blockhead"])
        docs.append((i, (" " if good else " |## ").join(words), "en", "clashing name"))
        labels.append((i, int(good), int(toxic)))
    return docs, labels


def test_classifiers_on_held_out_rows(spark):
    docs, labels = labelled_texts()
    texts = spark.createDataFrame([*docs, (1000, None, None, None), (1001, "", "en", None)], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((byte_cnn.score_quality, 1), (compression.score_toxicity, 2)):
        rows = score(texts, marks).collect()
        assert len(rows) == len(docs) + 2 and all(0 <= r["score"] <= 1 for r in rows)
        truth = {row[0]: row[column] for row in labels}
        apart = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
        assert sum(r["predicted"] == truth[r["doc_id"]] for r in apart) >= 0.95 * len(apart) > 0


def test_toxic_rows_are_dropped(spark):
    docs, labels = labelled_texts()
    texts = spark.createDataFrame(docs, DOCS)
    left = compression.drop_toxic(texts, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert left.columns == texts.columns
    ids = {r["doc_id"] for r in left.collect()}
    assert len(ids ^ {i for i, _, toxic in labels if not toxic}) <= 0.03 * len(docs)


def test_inflected_toxic_words_of_a_rare_language(spark):
    """Made-up texts: in one language of ten the toxic words share a stem and take many endings."""
    docs, labels = labelled_texts(900)
    draw = random.Random(8)
    prose = ["".join(draw.choices("bcdfglmu", k=draw.randint(3, 8))) for _ in range(200)]
    endings = ["".join(draw.choices("aeiou", k=2)) for _ in range(25)]
    for i in range(1000, 1100):
        words = draw.choices(prose, k=100)
        if i % 4 == 0:
            words[::12] = ["grobnik" + draw.choice(endings) for _ in words[::12]]
        docs.append((i, " ".join(words), "xx", None))
        labels.append((i, 1, int(i % 4 == 0)))
    scored = compression.score_toxicity(spark.createDataFrame(docs, DOCS),
                                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {r["doc_id"]: r["predicted"] for r in scored.where("held_out AND doc_id >= 1000").collect()}
    assert sum(i % 4 == 0 for i in found) > 0 and found == {i: int(i % 4 == 0) for i in found}


def test_classifiers_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "en", None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (byte_cnn.score_quality, compression.score_toxicity):
        assert score(docs, none).count() == 1
        assert score(docs.limit(0), none).count() == 0


def test_quality_counts_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", "\n\n", "a b c a b c", "a a a a a", "x\nx\n\nx\ty", "#1 <b>", "the " * 60]
    texts += ["\n".join(" ".join(draw.choices("abcd", k=draw.randint(0, 9))) for _ in range(draw.randint(1, 20)))
              for _ in range(40)]
    rows = divergence.judge_documents(spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], DOCS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["kept"] and r["base_failed"])


def test_long_texts_without_common_words_are_rejected(spark):
    draw = random.Random(6)
    rare = lambda: "".join(draw.choices("etaoinshr", k=7))
    prose = lambda: " ".join(draw.choice(divergence.COMMON_WORDS["en"]) if draw.random() < 0.25 else rare() for _ in range(400))
    rows = [(i, prose(), "en", None) for i in range(30)] + [(99, " ".join(rare() for _ in range(400)), "en", None)]
    judged = divergence.judge_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert [r["doc_id"] for r in judged if not r["kept"]] == [99]


def test_junk_makes_no_reference_for_junk(spark):
    """Made-up texts without common words stay rejected, also where they alone carry a language's name."""
    draw = random.Random(7)
    rare = lambda: "".join(draw.choices("etaoinshr", k=7))
    prose = lambda: " ".join(draw.choice(divergence.COMMON_WORDS["en"]) if draw.random() < 0.25 else rare() for _ in range(400))
    junk = lambda: " ".join(rare() for _ in range(400))
    rows = [(i, prose(), "en", None) for i in range(30)] + [(i, junk(), "en" if i == 100 else "zz", None) for i in range(100, 140)]
    judged = divergence.judge_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(30))
    assert divergence.judge_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_other_columns_do_not_change_toxicity(spark):
    docs, labels = labelled_texts()
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    renamed = [(i, text, random.Random(i).choice(["xx", "de", None]), None) for i, text, _, _ in docs]
    one, two = ({r["doc_id"]: r["score"] for r in compression.score_toxicity(spark.createDataFrame(d, DOCS), marks).collect()}
                for d in (docs, renamed))
    assert one == two


def test_jensen_shannon_distance(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(
        divergence.jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("apart"),
        divergence.jensen_shannon(F.array(F.lit(0.3), F.lit(0.7)), F.array(F.lit(0.3), F.lit(0.7))).alias("equal")).first()
    assert abs(row["apart"] - 1) < 1e-12 and row["equal"] < 1e-12


def test_toxicity_is_not_learnt_on_the_driver(spark, monkeypatch):
    texts = [(i, f"made up {'vile' if i % 2 else 'kind'} text") for i in range(40)]
    marks = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    monkeypatch.setattr(compression, "train", lambda *_: pytest.fail("learnt on the driver"))
    left = compression.drop_toxic(spark.createDataFrame(texts, "doc_id long, text string"), marks)
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in texts if i % 2 == 0}
