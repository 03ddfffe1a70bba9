"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node that has a link.

    ``links`` has columns ``a`` and ``b``; direction, repeats, loops and order don't matter.
    Stars are contracted in turn around a node's larger and its smaller neighbours until
    nothing changes, which takes a number of steps that grows with the logarithm of the
    graph.  Minima are combined before each shuffle, and adaptive execution splits the rows
    of a node with very many links.  No step broadcasts links, which would all pass through
    the driver.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    stars = checkpointed(links.where("a <> b").select(larger, smaller).distinct())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("to", "node"))
        outer = _with_least(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        inner = _with_least(outer.distinct())
        moved = inner.where("to <> least").select("to", "least")
        stars = checkpointed(moved.union(inner.select("node", "least")).toDF("node", "to").distinct())
    roots = stars.select("to", "to")
    return stars.union(roots).toDF("node", "component").distinct()


def _with_least(links: DataFrame) -> DataFrame:
    """Each link with the smallest node among ``node`` and all that it links to."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(least.hint("merge"), "node").withColumn("least", F.least("node", "least"))


def _digest(stars: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
