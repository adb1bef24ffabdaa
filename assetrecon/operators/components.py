"""Groups of things that links tie together, however many links lead from one to the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Store = Callable[[str, DataFrame], DataFrame]


def _to_least(links: DataFrame, towards_smaller: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the least node around it."""
    if towards_smaller:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    met = near.join(least, "node")
    moved = met.where("other <> least" if towards_smaller else "other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if towards_smaller:
        moved = moved.union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, store: Store) -> DataFrame:
    """(node, group) for every node of the links (a, b); group is the least node tied to it.

    Steps in turn tie every node's larger, then its smaller neighbours to the
    least node around it, until each group is a star around its least node.
    That takes a number of steps that grows with the logarithm of the longest
    chain, and the number of links never grows.  ``store`` writes each step's
    links as a table; only a count and a checksum reach the driver.  Links with
    a null end tie nothing.
    """
    step = 0
    stars = store("links_0", links.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known, seen = None, _checksum(stars)
    while known != seen:
        step += 1
        wide = store(f"links_{step}_wide", _to_least(stars, towards_smaller=False))
        stars = store(f"links_{step}", _to_least(wide, towards_smaller=True))
        known, seen = seen, _checksum(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("group")).union(stars.select("b", "b").distinct())


def _checksum(links: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF)))).first())
