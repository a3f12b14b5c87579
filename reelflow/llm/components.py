"""Connected components of a graph too large for one machine.

Alternates the two steps of Kiveris et al., "Connected Components in MapReduce
and Beyond": each node links its larger neighbours, then its smaller ones, to
the smallest node it knows.  The number of links never grows, and stars remain
at the end.  Each round is stored, so lost executors don't repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """From undirected links ``a``, ``b`` (longs): every linked ``node`` and the smallest of its ``component``.

    Repeated links, links to oneself and links with a null are harmless; no links give no rows.
    """
    links = checkpointed(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                         .filter("node <> low").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("found")) \
            .select("node", F.least("node", "found").alias("lowest"))
        # Larger neighbours move to the smallest; a node that is itself the smallest keeps them.
        large = both.join(lowest, "node").filter("low > node").select(F.col("low").alias("node"),
                                                                      F.col("lowest").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(least, "node").select(
            F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(F.col("low")).alias("node"),
            F.col("lowest").alias("low")).distinct()
        links = checkpointed(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
