"""Reading corpus tables, cutting lineage with written tables, and gapless row numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetrecon.session import work_root


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Whatever reads the result neither repeats the work behind it nor depends
    on an executor that may be lost.
    """
    path = work_root(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], name: str = "row_no", total: str = "row_total") -> DataFrame:
    """Number all rows from 0 without gaps in the order of ``order``, and add the row count.

    Rows are dealt out by range, so no key or single task ever holds them
    all.  Each range counts its own rows; the ranges' first numbers come from
    a running sum over one row per range.  Equal rows get adjacent numbers.
    """
    ranged = (
        stored(df, "unnumbered")
        .repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    rows = stored(ranged, "ranged").withColumn("_range", F.shiftright("_at", 33))
    # One row per range: at most as many as there are shuffle partitions.
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
        F.sum("_n").over(everything).alias(total),
    )
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        rows.join(F.broadcast(firsts), "_range")
        .withColumn(name, F.col("_first") + within)
        .drop("_range", "_first", "_at")
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
