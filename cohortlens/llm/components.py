"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


# Links per partition. There are far fewer links than documents, and the rounds over them would otherwise
# be spent on starting tasks and writing shuffle files that hold next to nothing.
PARTITION_LINKS = 100_000


def _to_least(links: DataFrame) -> DataFrame:
    """Every node and its least neighbour (itself if that is less), from rows of a and b."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the least node reachable from it, for every node of ``links`` (columns a and b).

    Repeatedly hangs the larger neighbours of each node, then the smaller ones,
    on its least neighbour, until nothing changes. The number of rows never
    grows, and the rounds grow with the logarithm of the longest path. Rows with
    a null are ignored; a node linked only to itself is its own component.
    """
    given = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    given = materialize(given.distinct())
    partitions = 1 + given.count() // PARTITION_LINKS
    given = given.coalesce(partitions)
    edges, before = given.where("a <> b"), None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        larger = both.join(_to_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        # The row of the least neighbour itself keeps its node.
        node = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        hung = larger.join(_to_least(larger), "a").select(node.alias("a"), F.col("low").alias("b")).distinct()
        edges = materialize(hung.coalesce(partitions))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    found = nodes.join(edges.select("a", F.col("b").alias("low")), "a", "left")
    return found.select(F.col("a").alias("node"), F.coalesce("low", "a").alias("component"))
