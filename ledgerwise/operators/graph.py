"""Connected components of a name graph with DataFrame joins.

Used to group units and counterparties that trade with one another, for
intercompany elimination.  Labels start as the node's own name; each round a
node takes the smallest label among itself and its neighbours, until no label
changes.  Every round is a few joins and an aggregate; lineage is cut with a
reliable checkpoint every few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root, reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 3) -> DataFrame:
    """(node, component) where component is the smallest node name reachable.

    ``edges`` are undirected; self-loops are allowed.  Each round a node takes
    the smallest label among itself and its neighbours, then jumps to its
    label's label (pointer jumping), which shortens chains geometrically, so
    rounds grow with the logarithm of the graph's diameter.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = reliable_checkpoint(labels)
    for rnd in count(1):
        hop = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
        nbr = hop.groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl"))
        stepped = labels.join(nbr, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        target = stepped.select(F.col("node").alias("_t"), F.col("label").alias("_tl"))
        jumped = stepped.join(target, F.col("label") == F.col("_t"), "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label"))
        new = reliable_checkpoint(jumped) if rnd % checkpoint_every == 0 else jumped.cache()
        changed = new.join(labels.select("node", F.col("label").alias("old")), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
