"""Connected components of a graph too large for one machine.

Each round joins every node to the smallest node it can see, alternating between
links to larger and to smaller neighbours, until every component is a star around
its smallest node. The number of rounds grows with the logarithm of the longest
path. Minima are combined inside the map tasks, so a node with many links sends
few rows to the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.session import ensure_context_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.least("a", "least").alias("a"), "b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; here a < b."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    joined = links.join(least, "b")
    return (joined.select(F.col("least").alias("a"), F.when(F.col("a") == F.col("least"), F.col("b"))
                          .otherwise(F.col("a")).alias("b"))
            .unionByName(least.select(F.col("least").alias("a"), "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Direction, repeated links and links of a node to itself do not matter; a node
    with only the latter is left out, as are links with a null end.
    """
    ensure_context_checkpoint_dir(links.sparkSession)
    links = (links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("a").distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        roots.select(F.col("a").alias("node"), F.col("a").alias("component")))
