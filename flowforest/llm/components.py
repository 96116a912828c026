"""Connected components of links between documents or passages, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforest.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of ``links`` (columns ``a``, ``b``) with their component's smallest end.

    Returns ``node`` and ``component``. Nothing is gathered by node: each round hooks every node
    to its smallest neighbour, which partial aggregation finds before the shuffle, and then
    links the hooked-to nodes instead. The number of links shrinks every round; a star of any
    size takes two rounds. Each round is written to the shared checkpoint folder.
    """
    links = links.select("a", "b").where("a <> b")
    links = cut_lineage(links.union(links.select("b", "a")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        hooks = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        hooks = cut_lineage(hooks.select("node", F.least("node", "least").alias("component")), "hooks")
        labels = hooks if labels is None else cut_lineage(follow(labels, hooks), "labels")
        left, right = (hooks.select(F.col("node").alias(end), F.col("component").alias(f"{end}_to")) for end in "ab")
        moved = links.join(left, "a").join(right, "b").where("a_to <> b_to")
        links = cut_lineage(moved.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def follow(labels: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace each label that was itself hooked to another node."""
    onward = hooks.select(F.col("node").alias("component"), F.col("component").alias("onward"))
    joined = labels.join(onward, "component", "left")
    return joined.select("node", F.coalesce("onward", "component").alias("component"))
