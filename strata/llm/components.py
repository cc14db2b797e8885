"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

BROADCAST_ROWS = 200_000


def kept(df: DataFrame) -> DataFrame:
    """The rows of ``df`` stored in the shared checkpoint folder, so that no executor's loss costs them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has node columns ``a`` and ``b``; their direction, repeats and
    links of a node to itself don't matter.  Nodes without links are absent.
    Each step ties every node's neighbours to the smallest of them, first the
    larger and then the smaller ones, until every component is a star around
    its smallest node.  The number of steps grows with the logarithm of the
    component size.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                 .where("node > root").distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(nearest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        edges = kept(larger.join(nearest, "node")
                     .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                     .where("node > root").distinct())
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == mark:
            return edges
        mark = found
