"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node named in ``links`` (columns a, b): node, root (its smallest node).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Each round is a grouping and a join on narrow rows, saved in the session's checkpoint
    folder; the number of rounds grows with the logarithm of the longest chain.
    A node with very many links is spread by partial aggregation and by the
    splitting of skewed joins, never gathered into a list.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least"))
        least = least.select("node", F.least("node", "_least").alias("_least"))
        large = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("_least").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("_least").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("_least").alias("root")),
            )).alias("e"))
            .select("e.*").where("node <> root").distinct()
        )
        after = small.checkpoint()
        if _digest(after) == _digest(edges):
            break
        edges = after
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.union(roots)


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when a round changed nothing."""
    h = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(F.lit((1 << 40) - 1))), F.bit_xor(h)).first())
