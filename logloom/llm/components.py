"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with over any path.

    ``links`` has the long columns ``a`` and ``b``; nulls, self-links and repeats
    do no harm.  Roots themselves get a row too.  Links are replaced, in turn, by
    links from each node's larger neighbours and from its smaller neighbours to
    its smallest one, until every node hangs directly on its root.  Hot nodes are
    reduced to partial minima before each shuffle, and each step is written to
    the checkpoint folder.
    """
    upper = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(upper)) != before:
        before = state
        # Each node passes its smallest neighbour on to its larger neighbours.
        both = upper.union(upper.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        upper = (upper.select(F.col("node").alias("far"), F.col("low").alias("node"))
                 .join(least, "node")
                 .select(F.col("far").alias("node"), F.col("least").alias("low")).distinct())
        # Then to its smaller neighbours.
        least = upper.groupBy("node").agg(F.min("low").alias("least"))
        upper = (upper.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("node"),
                                                    F.col("least").alias("low")))).alias("link"))
                 .select("link.*").where("node <> low").distinct().checkpoint())
    return (upper.select("node", F.col("low").alias("root"))
            .union(upper.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()))


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum; equal values mean that nothing changed."""
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "low")).alias("x")).first()
    return row.n, row.x or 0
