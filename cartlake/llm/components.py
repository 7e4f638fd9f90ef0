"""Connected components of a large edge list.

Two steps alternate until only stars are left.  The large-star step links every
greater neighbour of a node to the least node around it; the small-star step
does the same for the smaller neighbours.  What remains is one star per
component, centred on its least node.  A step deals the edges out once, by node,
so that a round costs three shuffles however few edges there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import cut_lineage


def _pairs(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(u, v) for each of ``pairs`` of every edge, without loops."""
    made = F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs))
    return edges.select(F.inline(made)).where("u != v")


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the least node ``m`` among u and its neighbours."""
    return edges.withColumn("m", F.least("u", F.min("v").over(Window.partitionBy("u"))))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour, or only greater ones."""
    ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                                         F.struct(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")) \
        .where("below + above > 1").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``component`` is the least node that can be reached, the node itself
    included.  Direction, repeated edges, loops and NULL ends don't matter.
    """
    links = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")) \
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    while True:
        large = _with_least(_pairs(links, ("u", "v"), ("v", "u"))).where("v > u")
        small = _with_least(_pairs(large, ("v", "m")))
        links = cut_lineage(_pairs(small, ("v", "m"), ("u", "m")).distinct())
        if _only_stars(links):
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
