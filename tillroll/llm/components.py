"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of the links between columns ``a`` and ``b``.

    Each pass takes the smallest label among the neighbours and then the label
    of that label, so long chains shrink by a growing factor.  Every pass is
    written to the shared folder and survives lost executors.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = cut_lineage(pairs.union(pairs.select("other", "node")).distinct())
    labels = both.groupBy("node").agg(F.min("other").alias("component")).select(
        "node", F.least("node", "component").alias("component"))
    while True:
        nearest = (both.join(labels.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("nearest")))
        stepped = labels.join(nearest, "node").select(
            "node", F.col("component").alias("before"),
            F.least("component", "nearest").alias("component"))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = cut_lineage(stepped.join(roots, "component").select(
            "node", F.least("component", "root").alias("component"), "before"))
        settled = labels.where(F.col("component") != F.col("before")).isEmpty()
        labels = labels.select("node", "component")
        if settled:
            return labels
