"""Connected components of a link table, by alternating large-star and small-star steps.

Every step links nodes to the smallest neighbour it knows, so a chain of n links shrinks to
stars in about log(n) rounds and the link table never grows.  Minimum and links meet in a
join, not in a per-node group, so Spark can split the links of a node with very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.corpus import saved


def _with_least(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return links.join(least, F.col("u") == F.col("node")).select("u", "v", F.least("u", "m").alias("m"))


def _pairs(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter("u <> v").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _pairs(_with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _with_least(down)
    return _pairs(near.select("u", F.col("m").alias("v")), near.select(F.col("v").alias("u"), F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (u, v) to (node, root): the smallest node of each linked node's component.

    Roots themselves and nodes without links have no row."""
    state, links = None, saved(_pairs(links.select("u", "v")), "links")
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
        links = saved(_small_star(_large_star(links)), "links")
