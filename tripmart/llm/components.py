"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import stored


def _to_lowest(links: DataFrame, beyond: bool) -> DataFrame:
    """Links the neighbours of each node to the lowest of them (or the node itself).

    ``links`` has (node, near). With ``beyond``, only neighbours above the node move.
    The lowest neighbours are stored first, so that the join reads plain shuffles, whose
    largest partitions adaptive execution can split: one node may have most links.
    """
    lowest = stored(links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low")))
    moved = links.join(lowest, "node")
    if beyond:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("low").alias("b")).union(lowest.select("node", "low"))
    return stored(moved.where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b), named by its lowest node: (node, component).

    Large-star and small-star steps take turns until nothing moves, which takes about
    log² of the largest component's size in rounds. Only a count and a checksum of the
    links reach the driver.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
        edges = _to_lowest(both.union(both.select("near", "node")), beyond=True)
        edges = _to_lowest(edges.select(F.col("a").alias("node"), F.col("b").alias("near")), beyond=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
