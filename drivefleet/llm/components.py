"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the smallest of them.

    ``links`` holds (node, other); the smallest neighbour is an aggregate, so a node with many links is no hot spot.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other")).where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are its ends.

    The component is the smallest node that the links reach. Each round first links larger neighbours to the smallest
    neighbour, then smaller ones, until nothing changes; the rounds grow with the logarithm of the longest path.
    Null ends are ignored, and links of a node to itself only name the node.
    """
    a, b = links.columns[:2]
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    edges = stored(ends.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .where("node > other").distinct(), "links")
    before = None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if sign == before or not sign[0]:
            break
        before = sign
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_smallest(both)
        edges = stored(_to_smallest(larger), "links")
    found = edges.select("node", F.col("other").alias("component"))
    alone = ends.select(F.explode(F.array("node", "other")).alias("node")).distinct().join(found, "node", "left_anti")
    return found.unionByName(alone.select("node", F.col("node").alias("component")))
