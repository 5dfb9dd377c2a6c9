"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.session import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node as (node, root), root being the smallest node of the component.

    `links` has the long columns (a, b), in any direction and number. Each round hooks every node's
    neighbours to the smallest node among them, first upwards and then downwards, until all links
    lead to the root; the rounds grow with the logarithm of the longest chain. Each round's links
    are kept in the checkpoint folder, so a lost executor costs one round at most.
    """
    scratch_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = down.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            # Every link now leads from a node to its root.
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select("b", "b").distinct().toDF("node", "root"))
        before = now
