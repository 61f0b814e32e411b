"""Connected components of a link table, without collecting links anywhere.

Links are rewired in rounds: every node's larger neighbours are hung on its
smallest neighbour, then its smaller ones. Each round is a grouped minimum
and an equi-join, and each round's links are written to the shared folder.
The rounds end when every node hangs directly on the smallest node of its
component; their number grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellscope.llm.storage import Workspace


def _hang(links: DataFrame, node: str, other: str) -> DataFrame:
    """Links with the smallest of each node and its neighbours as ``root``."""
    roots = links.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("root"))
    return links.join(roots, node)


def components(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, in any order and with
    any repeats; self-links and NULL ends are ignored. Returns ``node`` and
    ``component``, one row per node that has a link to another node.
    """
    one, two = links.columns
    links = workspace.save(links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
                           .where("high > low").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
        larger = _hang(both, "node", "other").where("other > node").select(F.col("other").alias("high"),
                                                                          F.col("root").alias("low")).distinct()
        smaller = (_hang(larger, "high", "low")
                   .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                   .where("high > low").distinct())
        after = workspace.save(smaller)
        reached = after.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        workspace.drop(links)
        links = after
        if reached == state:
            break
        state = reached
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
