"""Connected components of an edge list, by label propagation on DataFrames.

Every node starts with its own id as label.  Each round a node takes the
smallest label among itself and its neighbours, then jumps to the label of
its label (pointer jumping), which shortens long chains quickly.  Rounds
repeat until no label changes.  Lineage is cut every few rounds with
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most a few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 3) -> DataFrame:
    """(node, component) with component = smallest node id in the component."""
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).unionByName(
        edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))
    ).distinct()
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")) \
        .select(F.col("u").alias("node"), "label")
    previous = None
    for round_no in itertools.count(1):
        from_neighbours = both.join(labels, both["v"] == labels["node"]).groupBy("u").agg(
            F.min("label").alias("nlabel")
        )
        merged = labels.join(from_neighbours, labels["node"] == from_neighbours["u"], "left").select(
            "node", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        parent = merged.select(F.col("node").alias("p"), F.col("label").alias("plabel"))
        jumped = merged.join(parent, merged["label"] == parent["p"], "left").select(
            "node", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        if round_no % checkpoint_every == 0:
            jumped = cut_lineage(jumped)
        else:
            jumped = jumped.cache()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).count()
        if previous is not None:
            previous.unpersist()
        previous = jumped
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
