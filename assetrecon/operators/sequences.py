"""Each row's neighbour in its key's order, without a task that holds all rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: Sequence[str], block: str, order: Sequence[str], name: str) -> DataFrame:
    """Add the next row of the key, in the order of ``order``, as a struct of these columns; null after the last.

    ``block`` is a column that never falls along the order, such as the
    month.  Rows are ordered within each block of their key, and only the
    first row of each block is ordered over the whole key.
    """
    row = F.struct(*order)
    within = Window.partitionBy(*key, block).orderBy(*order)
    firsts = df.groupBy(*key, block).agg(F.min(row).alias("first"))
    following = firsts.withColumn("_after", F.lead("first").over(Window.partitionBy(*key).orderBy(block))).drop("first")
    return (
        df.withColumn(name, F.lead(row).over(within)).join(following, [*key, block])
        .withColumn(name, F.coalesce(name, "_after")).drop("_after")
    )
