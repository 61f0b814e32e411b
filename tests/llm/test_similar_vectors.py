"""The near-duplicate join of vectors on made-up directions."""

import numpy as np
import pyarrow as pa

from cellscope.llm import subspace


def test_vectors_move_at_most_four_times_before_chunking():
    draw = np.random.default_rng(4).normal(size=(50, 64))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(50)), pa.array([v.tobytes() for v in draw]), pa.array([1] * 50)], ["id", "vector", "copies"])
    assert 0 < sum(rows.num_rows for rows in subspace._slab_rows(0.9)([batch])) <= 4 * 50


def test_links_found_in_portions_join_the_same_groups():
    draw = np.random.default_rng(5)
    one, two = draw.integers(0, 300, (2, 200))
    pairs = np.stack([one, two], 1)
    root = np.arange(300)
    for part in np.split(pairs, 10):
        root = subspace._joined(root, [part])
    assert (root == subspace._joined(np.arange(300), [pairs])).all()
    assert (root[one] == root[two]).all()
