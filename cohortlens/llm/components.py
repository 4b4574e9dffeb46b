"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, if smaller than the node itself, else the node."""
    return edges.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    joined = both.filter("other > node").join(_to_smallest(both), "node")
    return joined.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_to_smallest(edges), "node")
    ends = F.explode(F.array("node", "other"))
    return joined.select(ends.alias("node"), F.col("smallest").alias("other")).filter("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes by the smallest node of their component: node, component.

    edges has two columns of comparable values. Nodes that are the smallest of their component are left out, as are
    those without an edge to another node. Each round is written to the shared folder; the number of rounds grows
    with the logarithm of the longest path.
    """
    a, b = edges.columns
    current = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node > other").distinct()
    before = None
    while True:
        current = stored(_small_star(_large_star(current)), "components")
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.withColumnRenamed("other", "component")
        before = mark
