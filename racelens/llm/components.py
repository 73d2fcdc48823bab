"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.common import stored


def _towards_minimum(links: DataFrame, keep_node: bool) -> DataFrame:
    """Link every neighbour ``dst`` of a node ``src`` to the smallest of the node and its neighbours.

    The minimum is an aggregate joined back, not a window, so that a node with
    very many neighbours is combined before the shuffle and split by the join.
    """
    lowest = links.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    moved = links.join(lowest, "src").select(F.col("dst").alias("a"), F.col("low").alias("b"))
    if keep_node:
        moved = moved.unionAll(lowest.select(F.col("src").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then each node's smaller neighbours
    and itself to the smallest.  The number of passes grows with the logarithm of the
    longest path.  Each pass is written to the shared folder.  Links may repeat
    and have either direction; a link with a null end, or from a node to
    itself, says nothing and is ignored.  No links give no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = None
    while True:
        both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionAll(
            links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (both.where("dst > src").join(lowest, "src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        links = stored(_towards_minimum(large, keep_node=True), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
