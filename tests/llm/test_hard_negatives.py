"""Hard negatives against sorting all rows for every anchor."""

import random

from pyspark.sql import functions as F

from cellscope.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def expected(rows, positives=5, negatives=10):
    rows = [(i, label, v) for i, label, v, _ in rows if None not in (i, label, v) and None not in v and v
            and all(abs(x) < float("inf") for x in v)]
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows
                        if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            out |= {(anchor, positive, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(fits[:negatives], 1)}
    return out


def test_negatives_equal_sorting_all_rows(spark, monkeypatch):
    draw = random.Random(9)
    rows = []
    for i in range(600):
        centre = i % 4
        vector = [float(draw.randint(-6, 6) + (9 if j % 4 == centre else 0)) for j in range(40)]
        rows.append((i, draw.choice([centre, 0, 0]), vector, "clash"))
    rows += [(700 + i, i % 3, rows[i][2], None) for i in range(40)]                  # equal vectors, so ties
    rows += [(1000, None, rows[0][2], None), (1010, 1, None, None), (1020, 1, [1.0, None], None), (1030, 1, [], None),
             (1040, 2, [float("nan")] * 40, None), (1050, 0, [1.0, 2.0], None), (None, 0, rows[0][2], None),
             (1060, 1, [float("inf")] * 40, None), (1070, 3, [0.0] * 40, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert len(want) > 1000
    for chunk in (1 << 15, 100):
        monkeypatch.setattr(mining, "CHUNK_ROWS", chunk)
        got = [tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
        assert len(got) == len(want) and set(got) == want


def test_summaries_bound_the_scores():
    import numpy as np

    draw = np.random.default_rng(3)
    one, two = draw.normal(size=(50, 21)), draw.normal(size=(70, 21)) + 1
    for length in (21, 8, 3, 1):
        (m, d), (n, e) = mining.summaries(one, length), mining.summaries(two, length)
        assert (np.abs(one @ two.T - m @ n.T) <= d @ e.T + 1e-9).all()


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
