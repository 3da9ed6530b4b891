"""Connected components of a link table by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velofleet.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``, both long).

    A component is named by its smallest node. Every round takes the smallest label among a
    node's neighbours and then the label of that label, so chains halve in length each
    round. Labels stay in written tables; the driver sees one flag per round.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialise(both.dropna().distinct(), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")
    )
    labels = materialise(labels, "labels")
    while True:
        near = (
            links.join(labels, links["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node",
            F.col("component").alias("old"),
            F.least("component", "near").alias("low"),
        )
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = materialise(
            lower.join(jump, "low").select(
                "node", F.least("low", "next").alias("component"), "old"
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where(F.col("component") < F.col("old")).isEmpty():
            return labels
