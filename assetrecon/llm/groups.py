"""Connected groups of a link table, found by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetrecon.llm.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every end of the links (a, b); group is the smallest node that links lead to.

    In each step a node takes the smallest label among its neighbours and then
    the label of that label, which halves the way still to go.  The labels
    are written after each step, and only their sum reaches the driver, to see
    whether any label has changed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct().toDF("node", "other"), "edges")
    labels = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("group")), "labels")
    total = labels.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
    while total is not None:
        near = (
            both.join(labels.toDF("other", "near"), "other")
            .groupBy("node").agg(F.min("near").alias("near"))
        )
        nearer = labels.join(near, "node").select("node", F.least("group", "near").alias("group"))
        nearer = stored(nearer, "nearer")
        labels = stored(
            nearer.join(nearer.toDF("at", "beyond"), F.col("group") == F.col("at"), "left")
            .select("node", F.least("group", F.coalesce("beyond", "group")).alias("group")),
            "labels",
        )
        before, total = total, labels.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
    return labels
