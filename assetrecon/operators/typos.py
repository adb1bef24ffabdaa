"""Pairs of short texts that are equal or one typo apart.

A typo is one character inserted, removed or replaced, or two neighbours
swapped.  Texts that are one typo apart become equal when the right character
is left out of one or both, so they meet in an equi-join on the hashes of all
such shortened forms; nothing is compared with everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """Distinct hashes of the text and of the text without each one of its characters."""
    each = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    without = F.transform(each, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.array_append(without, F.xxhash64(text)))


def one_typo_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal or one typo apart."""
    each = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(
        each,
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b,
    )
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b) == 2) & swapped)


def similar_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], text: str, other: str) -> DataFrame:
    """Rows of ``left`` and ``right`` equal in ``on`` whose texts are equal or at most one typo apart.

    The sides may share the columns ``on`` only.  A null in any of them
    matches nothing.
    """
    def keyed(df: DataFrame, column: str, own: str) -> DataFrame:
        return df.where(F.col(column).isNotNull()).select("*", F.explode(shortened(F.col(column))).alias(own))

    pairs = keyed(left, text, "_short").join(keyed(right, other, "_shorter").withColumnRenamed("_shorter", "_short"), [*on, "_short"])
    return pairs.where(one_typo_apart(F.col(text), F.col(other))).drop("_short").distinct()
