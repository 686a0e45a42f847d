"""Connected components of a link table, without gathering it anywhere.

Alternating star contraction: every round re-points each node's links at the
smallest node it can see, until each component is a star around its smallest
node. Rounds grow with the logarithm of the longest path. Each round is cut
off by a checkpoint in the shared folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b. Returns node, component (smallest node).

    Only nodes that have a link to another node appear. Null ends, loops and
    repeated links have no effect.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        new = _state(stars)
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new


def _state(stars: DataFrame) -> tuple:
    """Equal for equal link sets; one row of figures."""
    return tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
