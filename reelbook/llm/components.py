"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b); component is the smallest node reachable.

    Each round takes the smallest label among the neighbours, then that label's own label,
    so the number of rounds grows with the logarithm of a chain's length. Labels are
    written after each round and never leave the executors.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        best = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("best"))
        ahead = labels.select(F.col("node").alias("best"), F.col("component").alias("next"))
        labels = materialize(best.join(ahead, "best").select(
            "node", F.least("best", "next").alias("component"), "old"), "labels")
        changed = labels.filter(F.col("component") != F.col("old")).limit(1).count()
        labels = labels.drop("old")
        if not changed:
            return labels
