"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for each node of the links (a, b).

    Each round gives every node the least of itself and its neighbours, in an
    order that changes with the round, then links those instead.  The graph
    shrinks by a constant factor a round, chains included, and no group of
    nodes is gathered in one place.  ``component`` is one of the component's
    nodes.  Links with a null end, and of a node with itself, are ignored.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels, at = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.least(_ranked("a", at), _ranked("b", at))).alias("p")).select("node", F.col("p.n").alias("parent")), "parents")
        p, q = parents.toDF("a", "pa"), parents.toDF("b", "pb")
        links = stored(links.join(p, "a").join(q, "b").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).where("a != b").distinct(), "links")
        if labels is None:
            labels = parents
        else:
            labels = stored(labels.join(parents.toDF("parent", "next"), "parent", "left").select(
                "node", F.coalesce("next", "parent").alias("parent")), "labels")
        at += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.withColumnRenamed("parent", "component")


def _ranked(node: str, at: int) -> Column:
    """A node behind its rank in the order of round ``at``."""
    rank = F.xxhash64(node, F.lit(at)) if at else F.col(node)
    return F.struct(rank.alias("rank"), F.col(node).alias("n"))
