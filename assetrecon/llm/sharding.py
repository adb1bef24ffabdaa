"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered in key order, and a keyed permutation of those numbers
gives every row its place in the shuffled corpus.  The place alone says which
shard and slot a row has, and the permutation can be evaluated for any single
row number, so a reader finds a row's shard without looking at the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load, numbered, text_or_empty

ROUNDS = 6


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """A keyed permutation of 0 .. total-1, applied to ``number``.

    A Feistel network permutes the pairs (left, right) with both halves below
    ``side = ceil(sqrt(total))``.  A result outside the range is permuted
    again until it falls inside; it leaves the outside numbers after at most
    ``side**2 - total`` further steps, because no number repeats on the way.
    """
    root = F.ceil(F.sqrt(total.cast("double")))
    side = F.when(root * root < total, root + 1).otherwise(root).cast("long")

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / side).cast("long").alias("left"), F.pmod(x, side).alias("right"))
        keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
        return F.aggregate(
            keys,
            start,
            lambda half, key: F.struct(
                half["right"].alias("left"),
                F.pmod(half["left"] + F.pmod(F.xxhash64(half["right"], key), side), side).alias("right"),
            ),
            lambda half: half["left"] * side + half["right"],
        )

    def walk(x: Column) -> Column:
        steps = F.sequence(F.lit(1).cast("long"), F.greatest(side * side - total, F.lit(1)))
        return F.aggregate(steps, x, lambda at, _: F.when(at < total, at).otherwise(once(at)))

    # The first step leaves nearly every number inside; only the rest walk on.
    return walk_outside(once(number), total, walk)


def walk_outside(first: Column, total: Column, walk) -> Column:
    return F.element_at(
        F.transform(F.array(first), lambda x: F.when(x < total, x).otherwise(walk(x))), 1
    )


def sharded(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a shuffle of all rows into ``shards`` shards.

    Shards differ by one row at most, and the slots of each run from 0 without
    gaps.  The same rows, seed and shard count always give the same result.
    Null keys sort first; rows with equal keys are told apart by the other
    columns, and rows equal in all columns are interchangeable.
    """
    order = [key] + [c for c in df.columns if c != key]
    place = permuted(F.col("row_no"), F.col("row_total"), seed)
    return (
        numbered(df, order)
        .withColumn("place", place)
        .withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("place") / shards).cast("long"))
        .drop("row_no", "row_total", "place")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shuffled shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none) and
    ``text_crc32`` the checksum of its bytes, by which a shard can be verified.
    """
    rows = load(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharded(rows, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
