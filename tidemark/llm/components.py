"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Tie each node's neighbours (larger ones, or smaller ones and itself) to the least of them."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        linked = near.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        linked = linked.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        linked = (near.join(least, "node").where("other > node")
                  .select(F.col("other").alias("a"), F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Per node with a link: ``node`` and ``component``, the smallest node it can reach.

    ``edges`` holds one link per row in its first two columns, in any direction and
    any number of times. Each round ties every node's larger neighbours to its least
    neighbour and then its smaller ones, until every component is a star around its
    smallest node; the number of rounds grows with the logarithm of the nodes. Minima
    are taken before the shuffle, so a node with very many links is no hot spot. Each
    round is written to shared storage. Links with a null end or to itself are ignored.
    """
    a, b = edges.columns[:2]
    now = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    state = None
    while True:
        seen = Observation()
        mark = F.xxhash64("a", "b")
        now = written(_stars(_stars(now, small=False), small=True).observe(
            seen, F.count(F.lit(1)).alias("links"), F.bit_xor(mark).alias("xor"),
            F.sum(F.shiftrightunsigned(mark, 32)).alias("sum")), "links")
        if seen.get == state:
            break
        state = seen.get
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
