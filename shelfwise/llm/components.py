"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is connected with.

    Returns ``id, component``. Links count in both directions; repeated links,
    links of a node with itself and links with a null end (ignored) are
    allowed. Nodes and labels stay in Spark.

    Every round, all nodes that share a label move to the smallest label among
    their neighbours, and labels are then replaced by their own label. Whole
    groups merge at once, so the number of rounds grows with the logarithm of
    a component's diameter, not with the diameter. Minima are combined before
    each shuffle, which keeps nodes with very many links cheap.
    """
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    both = stored(known.union(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        seen = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        lowest = seen.groupBy("component").agg(F.min("low").alias("target"))
        hooked = seen.join(lowest, "component").select("id", "component", "target")
        jump = hooked.select(F.col("id").alias("target"), F.col("target").alias("next"))
        step = stored(
            hooked.join(jump, "target").select(
                "id", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")
            ),
            "labels",
        )
        labels = step.select("id", "component")
        if step.where("moved").isEmpty():
            return labels
