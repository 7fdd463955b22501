"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node, component (the smallest node in it).

    ``links`` has two columns of comparable node ids; direction, repeats, nulls and links of a
    node to itself don't matter. Nodes without a link to another node are left out.

    Every round hangs the larger neighbours of each node, then the smaller ones, under the
    smallest node known to it (Kiveris et al., "Connected components in MapReduce and beyond",
    2014). Long chains shrink by halves, so rounds grow with the logarithm of the diameter.
    Each round is stored on shared storage, and only a row count and a checksum reach the driver.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    tree = stored(links.filter(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    mark = None
    while True:
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == mark:
            return tree
        mark = now
        both = tree.union(tree.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "component")).alias("root"))
        far = both.join(smallest, "node").filter("component > node").select(F.col("component").alias("node"), F.col("root").alias("component"))
        roots = far.groupBy("node").agg(F.min("component").alias("root"))
        near = far.join(roots, "node").filter("component != root").select(F.col("component").alias("node"), F.col("root").alias("component"))
        tree = stored(near.union(roots.select("node", "root")).distinct(), "links")
