"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine at least c have a squared distance of at most
2 - 2c. After a rotation, the coordinates are split into ``BLOCKS`` blocks; in at
least one of them the squared distance is within that block's equal share of
the budget. Each block is joined by range: vectors are cut into slabs along the
block's first coordinate, as wide as the block's radius, so partners lie in one
slab or in neighbouring ones. Candidates are confirmed at once on the whole
vectors in double precision, and a pair counts only in its closest block.

Tasks return sums and spanning links per vector, never pairs, so families of
near copies stay small. Large slabs are cut into chunks compared pairwise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellscope.llm.components import components
from cellscope.llm.storage import Workspace

# Narrow blocks rule out little, and each one moves every vector once more. A vector also
# moves once per chunk of its slabs, so chunks are as large as a task can hold.
BLOCKS = 2
CHUNK = 1 << 16     # vectors of a slab that meet in one task
TILE = 1024         # vectors compared at once inside a task
ROUNDING = 1e-5     # more than single precision loses on unit vectors
HELD = 1 << 20      # links held by a task before they are reduced to spanning ones


def _unit_rows(batches):
    """Usable vectors as bytes: neither NULL nor zero, with finite components only."""
    for batch in batches:
        ids, vectors = [], []
        for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            vector = np.array(values.as_py() if values.is_valid else [], np.float64)
            if len(vector) and np.isfinite(vector).all() and vector.any():
                ids.append(key)
                vectors.append((vector / np.abs(vector).max()).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["id", "vector"])


def _units(column) -> np.ndarray:
    vectors = np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every direction over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _split(size: int) -> list[slice]:
    cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def _slab_rows(cosine: float):
    """Each vector once per block as a member of its slab and once as a guest of the slab below."""
    def run(batches):
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(batch.column(1)):
                by_size.setdefault(len(v.as_buffer()), []).append(i)
            for size, rows in by_size.items():
                part = batch.take(pa.array(rows))
                units = _units(part.column(1).to_pylist())
                blocks = _split(size // 8)
                turned = units @ rotation(size // 8)[:, [b.start for b in blocks]]
                width = np.sqrt((2 - 2 * cosine) / len(blocks)) + ROUNDING
                for b in range(len(blocks)):
                    slab = np.floor(turned[:, b] / width).astype(np.int32)
                    for guest in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), size // 8, np.int32)), pa.array(np.full(len(rows), b, np.int32)),
                             pa.array(slab - guest), pa.array(np.full(len(rows), guest, np.int32)), *part.columns],
                            ["size", "block", "slab", "guest", "id", "vector", "copies"])
    return run


def _spanning(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest reachable index of every node."""
    root = np.arange(count)
    while len(one):
        low = np.minimum(root[one], root[two])
        before = root.copy()
        np.minimum.at(root, one, low)
        np.minimum.at(root, two, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _joined(root: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The smallest reachable index of every node after more links."""
    pairs = np.concatenate([np.stack([np.arange(len(root)), root], 1), *found])
    return _spanning(len(root), pairs[:, 0], pairs[:, 1])


def _links_in_chunks(cosine: float):
    """Links between two chunks of a slab: how many each vector has there, and one towards its local component."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        size, block, left, right = (int(pdf[c].iloc[0]) for c in ("size", "block", "left", "right"))
        pdf = pdf.sort_values(["chunk", "id"])
        units, ids, copies = _units(pdf["vector"]), pdf["id"].to_numpy(), pdf["copies"].to_numpy()
        chunk = pdf["chunk"].to_numpy()
        blocks = _split(size)
        turned = units @ rotation(size)
        inner = turned[:, blocks[block]].astype(np.float32)
        norm, budget = (inner * inner).sum(1), (2 - 2 * cosine) / len(blocks) + ROUNDING
        rows, columns = np.flatnonzero(chunk == left), np.flatnonzero(chunk == right)
        links, found, held, root = np.zeros(len(ids), np.int64), [], 0, np.arange(len(ids))
        for i in range(0, len(rows), TILE):
            for j in range(i if left == right else 0, len(columns), TILE):
                a, b = rows[i:i + TILE], columns[j:j + TILE]
                near = inner[a] @ inner[b].T >= (norm[a][:, None] + (norm[b] - budget)) / 2
                one, two = np.nonzero(np.triu(near, 1) if left == right and i == j else near)
                one, two = a[one], b[two]
                for k in range(0, len(one), 1 << 16):
                    x, y = one[k:k + (1 << 16)], two[k:k + (1 << 16)]
                    real = (units[x] * units[y]).sum(1) >= cosine
                    x, y = x[real], y[real]
                    apart = (turned[x] - turned[y]) ** 2
                    closest = np.stack([apart[:, s].sum(1) for s in blocks]).argmin(0) == block
                    x, y = x[closest], y[closest]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    fresh = root[x] != root[y]
                    found.append(np.stack([x[fresh], y[fresh]], 1))
                    held += len(found[-1])
                    if held > HELD:
                        root, found, held = _joined(root, found), [], 0
        root = _joined(root, found)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``cosine``.

    Returns per row the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept``, True for that
    smallest one. NULL, empty and zero vectors and those with NULL or
    non-finite components link with nothing; nor do vectors of different sizes.
    """
    work = Workspace(vectors.sparkSession, "similar-vectors")
    usable = work.save(vectors.select(F.col(id_col).cast("long"), F.col(vector_col))
                       .mapInArrow(_unit_rows, "id long, vector binary"))
    classes = usable.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    classes = work.save(classes.select(F.col("first_id").alias("id"), "vector", "copies"))
    slabs = classes.mapInArrow(_slab_rows(cosine), "size int, block int, slab int, guest int, id long, vector binary, copies long")
    slab = ["size", "block", "slab"]
    chunks = slabs.groupBy(*slab).agg(*[F.ceil(F.count_if(F.col("guest") == g) / CHUNK).cast("int").alias(f"chunks{g}")
                                        for g in (0, 1)]).where("chunks0 > 0")
    # Members have chunks 0 to chunks0 - 1, guests those after. Guests meet members, not each other.
    own = F.pmod(F.hash("id"), F.when(F.col("guest") == 0, F.col("chunks0")).otherwise(F.col("chunks1"))) \
        + F.col("guest") * F.col("chunks0")
    last = F.when(F.col("guest") == 0, F.col("chunks0") + F.col("chunks1")).otherwise(F.col("chunks0")) - 1
    spread = (slabs.join(chunks, slab).withColumn("chunk", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("left", F.least("chunk", "other")).withColumn("right", F.greatest("chunk", "other"))
              .select(*slab, "left", "right", "chunk", "id", "vector", "copies"))
    found = work.save(spread.groupBy(*slab, "left", "right")
                      .applyInPandas(_links_in_chunks(cosine), "id long, links long, root long"))
    nodes = components(work, found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, "id", "left").join(nodes.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(named, "vector").select("id", "n_links", "component_id").dropDuplicates(["id"])
    return (vectors.select(F.col(id_col).alias("id")).join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
