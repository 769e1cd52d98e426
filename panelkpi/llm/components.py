"""Connected components of a graph given as a table of links, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.session import checkpoint_dir


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node reachable from every node that has a link: ``node``, ``component``.

    ``links`` has two columns of comparable ids; direction, repeated links and loops do not
    matter.  Each round links every node's larger neighbours, and then all its smaller ones, to
    the smallest node among them, until each component is a star around its smallest node.  A
    round works on aggregates per node, so a node with very many links is combined before the
    shuffle, and the rounds grow with the logarithm of the longest path.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.u", "e.v").where("u != v").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
