"""Differences between two snapshots of one table, opening only the parts that differ.

Rows are dealt into buckets by key, and each bucket gets a checksum of its
rows.  Buckets stand in two levels: the second is computed only below first
level buckets that differ, and whole rows are compared only below differing
second level ones.  Bitmaps tell every task which these are, so two nearly equal
snapshots are scanned, but hardly anything of them is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetrecon.operators.bitmaps import placed_bits, with_marks


def _hashed(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    # Hashing passes over nulls, so their places are hashed as well.
    row = F.xxhash64(*(F.col(c).isNull() for c in columns), *columns)
    return placed_bits(df.withColumn("_row", row), key)


def _differing(older: DataFrame, newer: DataFrame, buckets: Sequence[str]) -> DataFrame:
    """Buckets whose rows are not the same on both sides."""
    halves = {"_high": F.shiftright("_row", 32), "_rest": F.col("_row").bitwiseAND(F.lit(0xFFFFFFFF))}

    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.groupBy(*buckets).agg(F.count(F.lit(sign)).alias("_n"), *[F.sum(c).alias(n) for n, c in halves.items()]).select(
            *buckets, *(F.col(c) * sign for c in ("_n", *halves))
        )

    total = sums(older, 1).union(sums(newer, -1).toDF(*buckets, "_n", *halves)).toDF(*buckets, "_n", *halves)
    both = total.groupBy(*buckets).agg(*[F.sum(c).alias(c) for c in ("_n", *halves)])
    return both.where("_n <> 0 or _high <> 0 or _rest <> 0").select(*buckets)


def snapshot_diff(older: DataFrame, newer: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key that was ``added``, ``removed`` or ``changed``: ``change``, ``older``, ``newer`` and ``changed_columns``.

    ``older`` and ``newer`` hold the whole rows.  Null equals null and NaN
    equals NaN.  Keys are unique in a snapshot; rows without a key are paired
    with equal rows only, so they are added or removed, never changed.
    """
    keyed = [_hashed(df.select(*columns).where(F.col(key).isNotNull()), key, columns) for df in (older, newer)]
    # A first level bucket is a bitmap, and its bits are those of the second level.
    top = F.broadcast(_differing(*keyed, ["_bitmap"]))
    keyed = [df.join(top, "_bitmap", "left_semi") for df in keyed]
    low = _differing(*keyed, ["_bitmap", "_bit"])
    old, new = (
        with_marks(df, low, "_differs").where("_differs").select(F.col(key).alias("_key"), F.struct(*columns).alias(name))
        for df, name in zip(keyed, ("older", "newer"))
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(f"older.{c}").eqNullSafe(F.col(f"newer.{c}")), F.lit(c)) for c in columns]))
    paired = (
        old.join(new, "_key", "full")
        .withColumn("change", F.when(F.col("older").isNull(), "added").when(F.col("newer").isNull(), "removed").otherwise("changed"))
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.array_join(changed, ",")))
        .where("changed_columns is null or changed_columns <> ''").select("change", "older", "newer", "changed_columns")
    )
    loose = [df.select(*columns).where(F.col(key).isNull()) for df in (older, newer)]
    row, none = F.struct(*columns), F.lit(None)
    kind = new.schema["newer"].dataType
    added = loose[1].exceptAll(loose[0]).select(F.lit("added"), none.cast(kind), row, none.cast("string"))
    removed = loose[0].exceptAll(loose[1]).select(F.lit("removed"), row, none.cast(kind), none.cast("string"))
    return paired.union(added).union(removed)
