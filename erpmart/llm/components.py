"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: (``node``, ``component``), the component's smallest node.

    ``links`` has the columns ``left`` and ``right``. Each round ties every
    node's larger neighbours to its smallest one, then every node's smaller
    neighbours to the smallest of them. Links never outnumber the first ones,
    paths shorten to stars in logarithmically many rounds, and no step gathers
    a node's links in one place: they are counted and joined.
    """
    edges = links.where("left <> right").select(
        F.greatest("left", "right").alias("node"), F.least("left", "right").alias("other")
    )
    edges = stored(edges.distinct(), "links")
    while True:
        both = edges.union(edges.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("node").agg(F.min("other").alias("lowest"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
        fresh = stored(small.where("node <> other").distinct(), "links")
        # Stars only: each node has one link, and no centre has a link of its own.
        moved = fresh.join(edges, ["node", "other"], "left_anti").limit(1).count() + edges.join(fresh, ["node", "other"], "left_anti").limit(1).count()
        edges = fresh
        if not moved:
            break
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
