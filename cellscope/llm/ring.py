"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a key belongs to the next point
clockwise. No shard takes more than its share of the rows: keys that find
their shard full go on clockwise to the next point whose shard has room.
With shares that add up to the row count, shard sizes differ by one at most.

The ring is cut into a fixed number of cells. Only the row count of each
cell reaches the driver, which plans what part of a cell goes where; rows
find their place by their rank inside their cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window, functions as F

CELLS = 1 << 14


def _points(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]) % CELLS
    return sorted((cell(s, n), s) for s in range(shards) for n in range(nodes))


def plan_cells(counts: dict[int, int], shards: int, nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Parts of cells per shard: cell, first and last rank, shard and the slot of the first rank.

    Keys fill their own shard first, in ring order; what overflows moves on clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slot = [0] * shards
    points = _points(shards, nodes)
    parts, overflow = [], []

    def place(cell: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            parts.append((cell, rank, rank + taken - 1, shard, slot[shard]))
            room[shard] -= taken
            slot[shard] += taken
        return taken

    for cell, count in sorted(counts.items()):
        at = bisect_left(points, (cell, -1)) % len(points)
        taken = place(cell, 0, count, points[at][1])
        if taken < count:
            overflow.append((cell, taken, count - taken))
    for cell, rank, count in overflow:
        while count:
            points = [p for p in points if room[p[1]]] if not all(room[p[1]] for p in points) else points
            taken = place(cell, rank, count, points[bisect_left(points, (cell, -1)) % len(points)][1])
            rank, count = rank + taken, count - taken
    return parts


def assign_shards(rows: DataFrame, key: str, shards: int = 16, nodes: int = 64) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, a gapless number from 0 inside the shard.

    Keys may repeat or be NULL; every row gets a place of its own. An empty table stays empty.
    """
    placed = rows.withColumn("_hash", F.xxhash64(F.col(key))).withColumn("_cell", F.pmod("_hash", F.lit(CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    plan = rows.sparkSession.createDataFrame(plan_cells(counts, shards, nodes),
                                             "_cell int, _first long, _last long, shard int, _slot long")
    inside = Window.partitionBy("_cell").orderBy("_hash", key)
    return (placed.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(F.broadcast(plan), "_cell").where("_rank BETWEEN _first AND _last")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .select(*[F.col(c) for c in rows.columns], "shard", "slot"))
