"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled by itself; each round a node
takes the smallest label among itself and its neighbours, then the label of its label. Rounds repeat
until no label changes, so chains of any length are followed to the end. Each round is two
aggregations (with map-side partial minima) and joins on node ids; the labels are checkpointed every
round, which cuts the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.session import work_root

LOG = logging.getLogger(__name__)


def connected_components(
    nodes: DataFrame, edges: DataFrame, *, node: str = "node", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """``node`` and ``component``: the smallest node id in its connected component.

    ``nodes`` holds one column ``node`` (every node, linked or not); ``edges`` holds ``src``, ``dst``.
    Node ids must be comparable (text compares in code-point order).
    """
    work_root(nodes.sparkSession)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = links.checkpoint()
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        neighbour_min = (
            links.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("nb"))
        )
        stepped = labels.join(neighbour_min.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nb", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left")
            .select(F.col("s.node").alias("node"), F.least("s.label", F.coalesce("t.label", "s.label")).alias("label"))
        ).checkpoint()
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    LOG.info("connected components settled after %d rounds", rounds)
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
