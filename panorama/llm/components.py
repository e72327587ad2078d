"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panorama.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: the least node in it.

    `edges` has two columns of one type; the result has `node` and `component`. Edges with
    a null end or equal ends count for nothing. Each round hangs every node's greater
    neighbours, and then its lesser ones, under the least node around it, until each
    component is a star. The number of edges never grows, and rounds grow with the
    logarithm of the longest path.
    """
    a, b = edges.columns
    links = saved(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    state = F.struct(
        F.count("*").alias("n"), F.sum(F.xxhash64("node", "component") % (1 << 31)).alias("sum")
    )
    before = links.select(state).first()[0]
    while before["n"]:
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        greater = (
            both.join(least, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        least = greater.groupBy("node").agg(F.min("component").alias("least"))
        lesser = greater.join(least, "node").where(F.col("component") != F.col("least"))
        links = saved(
            lesser.select(F.col("component").alias("node"), F.col("least").alias("component"))
            .union(least.select("node", F.col("least").alias("component")))
            .distinct(),
            "links",
        )
        after = links.select(state).first()[0]
        if after == before:
            break
        before = after
    return links
