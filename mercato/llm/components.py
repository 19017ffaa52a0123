"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to ``node`` and ``component``, the smallest node of its component.

    Every round a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel ever farther. The result of a
    round is written to shared storage; the driver only sees how many labels
    changed. Nodes without links don't appear.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .where("a != b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                   "components")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        best = (labels.join(near, F.col("node") == F.col("a"))
                .select("node", F.least("component", "near").alias("best"), F.col("component").alias("before")))
        target = labels.select(F.col("node").alias("best"), F.col("component").alias("next"))
        moved = stage(best.join(target, "best")
                      .select("node", F.least("best", "next").alias("component"), "before"), "components")
        labels = moved.select("node", "component")
        if moved.where("component != before").limit(1).count() == 0:
            return labels
