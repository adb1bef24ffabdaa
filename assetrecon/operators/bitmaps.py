"""Bitmaps that tell which rows a join concerns, so that the others need not move.

A key falls into one bit of 1,024 bitmaps.  These take 4 MiB in all, however
many keys there are, so every task gets them.  Several keys may share a bit:
a key that is not set is in none of the marked rows, one that is set may be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAPS = 1024
BITS = 32_768  # of each bitmap that Spark builds


def placed_bits(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the ``_bitmap`` and the ``_bit`` in it that stand for each row's ``key``."""
    spread = F.pmod(F.xxhash64(key), F.lit(BITMAPS * BITS))
    return df.select("*", F.floor(spread / BITS).alias("_bitmap"), (spread % BITS).alias("_bit"))


def set_bits(places: DataFrame) -> DataFrame:
    """One row per bitmap with every ``_bit`` of ``places`` set."""
    return places.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def is_set() -> Column:
    """Whether a row's ``_bit`` is set in ``_bits``; false without a bitmap."""
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))


def with_marks(placed: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """``placed`` rows with a column ``name``: whether their bit is one of ``places``."""
    marked = placed.join(F.broadcast(set_bits(places)), "_bitmap", "left").withColumn(name, is_set())
    return marked.drop("_bitmap", "_bit", "_bits")


def rows_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is one of the stored table ``wanted``; hardly any others move to find that out."""
    told = with_marks(placed_bits(rows, key), placed_bits(wanted, key), "_may_be")
    return told.where("_may_be").drop("_may_be").join(wanted.select(key), key, "left_semi")


def rows_not_among(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is none of the stored table ``unwanted``; most of them stay where they are."""
    told = with_marks(placed_bits(rows, key), placed_bits(unwanted, key), "_may_be")
    moved = told.where("_may_be").join(unwanted.select(key), key, "left_anti").select(*rows.columns)
    return told.where("not _may_be").select(*rows.columns).union(moved)
