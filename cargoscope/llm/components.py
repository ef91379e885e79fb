"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, component.

    `links` has two columns of integers. Each round hangs the larger neighbours
    of a node on its smallest one, then the smaller ones, until every node
    hangs on the smallest of its component. That takes about as many rounds as
    the logarithm of the longest chain. A node's minimum is an aggregate that
    is joined back, so a node with many links isn't handled in one task.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct(), "links")
    state = None
    while state != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = stored(larger.where("node <> to").distinct(), "links")
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(smaller.unionByName(least.select("node", F.col("least").alias("to"))).where("node <> to").distinct(), "links")
    return edges.select("node", F.col("to").alias("component"))
