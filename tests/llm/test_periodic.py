"""Periodic runs against a direct search for every start and period."""

import hashlib
import random
import re

from cellscope.llm import periodic


def runs_of(words, shortest):
    """Every maximal stretch with a smallest period that fits in it twice."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(5)
    texts = [" ".join(draw.choices("ab", k=draw.randint(0, 80))) for _ in range(60)]
    texts += [" \n".join(draw.choices("abcd", k=draw.randint(0, 200))) for _ in range(40)]
    for _ in range(40):
        unit = draw.choices("abcde", k=draw.randint(1, 30))
        texts.append(" ".join(draw.choices("xyz", k=9) + unit * draw.randint(2, 6) + unit[:3] + draw.choices("ab", k=20)))
    return [*texts, "word " * 3000, "same same", "", "   ", None, "ä b " * 7, "lone"]


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b " * 8, None), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    for shortest in (12, 5):
        out = periodic.periodic_runs(docs, shortest=shortest).collect()
        assert len(out) == len(rows)
        for row in out:
            text = "a b " * 8 if row["doc_id"] is None else texts[row["doc_id"]]
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            want = runs_of(words, shortest)
            assert [tuple(r) for r in row["runs"]] == want
            assert row["collapsed"] == collapsed(words, want)


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b c " * 5 + "x " * 15), (2, "no repeats here"), (3, None)], "doc_id long, text string")
    first, second, third = periodic.run_digest(periodic.periodic_runs(docs)).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 15, 3, 5000, sha("0,15,3\n15,15,1\n"), sha("a b c x"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha("no repeats here"))
    assert third["collapsed_sha256"] == sha("") and third["n_runs"] == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.run_digest(periodic.periodic_runs(empty)).count() == 0
