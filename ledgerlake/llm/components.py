"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (``a``, ``b``); the component is its smallest node.

    Edges are re-tied to ever smaller neighbours, alternately from the larger and
    the smaller end, until every node hangs on the smallest node of its component.
    Only a minimum per node is computed, so a node may have any number of edges.
    """
    ties = stored(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct(), "ties"
    )
    before = None
    while True:
        # Larger neighbours of a node move to its smallest neighbour (or itself).
        both = ties.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(ties.select(F.col("lo"), F.col("hi")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        ties = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        least = ties.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = ties.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        ties = stored(moved.where("hi > lo").distinct(), "ties")
        state = ties.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before = state
    members = ties.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.union(ties.select("lo", "lo").distinct())
