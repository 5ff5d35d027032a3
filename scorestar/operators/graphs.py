"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.session import checkpoint_root


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the edge set changes; two numbers reach the driver."""
    mixed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m")) \
        .select("src", F.least("src", "_m").alias("_m"))
    return both.join(least, "src").where(F.col("dst") > F.col("src")) \
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return moved.unionByName(least.select("src", F.col("_m").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node connected to it: columns node, label.

    edges has columns src and dst, read as undirected; rows with a null end or
    with equal ends link nothing.  Large-star and small-star steps alternate
    until the edges stop changing; each pair of steps shortens all paths at
    once, so the number of rounds grows with the logarithm of the longest
    path.  Both steps are aggregations that combine before the shuffle and
    joins against one row per node, so a node linked to a large share of all
    others does not land in one task.  Every round is checkpointed: a lost
    executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .distinct().checkpoint()
    before = _signature(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    centres = current.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(centres)
