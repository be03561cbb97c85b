"""Shortest hop counts in a directed graph, by level-synchronous search.

Each round joins the newest frontier of (source, target) pairs with the edge
list and keeps pairs not reached before; round ``k`` finds every pair whose
shortest path has ``k`` edges. The number of rounds is the graph's diameter,
and each round's new pairs are checkpointed, so lineage stays short and
earlier rounds are never recomputed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All ordered pairs (from_node, to_node) with to_node reachable from
    from_node, and the fewest edges between them; a node is not paired with
    itself. ``edges`` may hold repeats and self-loops."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    ).distinct().checkpoint()
    known = e.select(F.col("a").alias("from_node"), F.col("b").alias("to_node"), F.lit(1).alias("hops"))
    frontier = known
    for level in count(2):
        step = frontier.join(e, frontier["to_node"] == e["a"]).select(
            "from_node", F.col("b").alias("to_node")
        ).where(F.col("from_node") != F.col("to_node")).distinct()
        fresh = step.join(known, ["from_node", "to_node"], "left_anti").withColumn("hops", F.lit(level))
        fresh = fresh.checkpoint()
        if fresh.isEmpty():
            break
        # ``known`` stays a union of checkpointed rounds: short lineage, and
        # earlier rounds are never rewritten.
        known = known.unionByName(fresh)
        frontier = fresh
    return known
