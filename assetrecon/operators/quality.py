"""Data-quality operators: missing keys, duplicate keys, first row per key.

Keys are counted by an aggregate rather than a window.  It combines map-side,
so a key held by a third of all rows costs one partial count per task instead
of one huge window partition.  Unique rows travel with their count, so removing
duplicates reads its input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(c: Column, blank_is_missing: bool = True) -> Column:
    if not blank_is_missing:
        return c.isNull()
    return c.isNull() | (c.cast(T.StringType()) == "")


def missing_report(
    df: DataFrame, keys: Sequence[str], label: str = "missing_key", blank_is_missing: bool = True
) -> DataFrame:
    """One row per (row, key) where the key is null (or ''); ``label`` names the key.

    A row lacking two keys appears twice.  Built with one pass over ``df``.
    """
    tags = F.array(*(F.when(_is_missing(F.col(k), blank_is_missing), F.lit(k)) for k in keys))
    return df.select(F.explode(F.array_compact(tags)).alias(label), *df.columns)


def quarantine_missing(
    df: DataFrame, keys: Sequence[str], drop_on: Sequence[str] | None = None, blank_is_missing: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with every required key and a per-key reject report.

    ``drop_on`` chooses which keys remove rows (all of ``keys`` by default);
    the report always covers every key.
    """
    enforce = list(keys if drop_on is None else drop_on)
    keep = F.lit(True)
    for k in enforce:
        keep = keep & ~_is_missing(F.col(k), blank_is_missing)
    return df.where(keep), missing_report(df, keys, blank_is_missing=blank_is_missing)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` held by more than one row (null counts as one value)."""
    return (
        df.groupBy(F.col(key).alias("_dup_key"))
        .agg(F.count(F.lit(1)).alias("_dup_rows"))
        .where(F.col("_dup_rows") > 1)
        .select("_dup_key")
    )


def duplicates(df: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Every row whose ``key`` value occurs more than once, all members of each group.

    ``repeated`` may hold the stored :func:`duplicate_keys`, so that they are not counted again.
    """
    dups = duplicate_keys(df, key) if repeated is None else repeated
    return df.join(dups, df[key].eqNullSafe(dups["_dup_key"]), "left_semi")


def without_duplicates(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """Rows whose ``key`` value is none of the stored :func:`duplicate_keys`.

    These are few as a rule, and Spark then sends them to the rows instead of
    moving every row to its key.
    """
    return df.join(repeated, df[key].eqNullSafe(repeated["_dup_key"]), "left_anti")


def keep_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` value occurs exactly once; every member of a duplicate group goes.

    A group keeps its row count and one of its rows; of a group of one row,
    that is the row itself.
    """
    groups = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*(F.col(c) for c in df.columns))).alias("_row")
    )
    return groups.where(F.col("_rows") == 1).select("_row.*")


def duplicate_report(df: DataFrame, keys: Sequence[str], label: str = "duplicate_key") -> DataFrame:
    """For each key separately, every row of ``df`` whose value occurs more than once.

    ``label`` names the key; a row duplicated on two keys appears twice.
    """
    reports = [duplicates(df, k).select(F.lit(k).alias(label), *df.columns) for k in keys]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def first_per_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` value (null is one value): the first by ``order``, ascending, nulls last.

    ``order`` defaults to the remaining columns in schema order, which makes
    the choice independent of partitioning and input order.  Written as a
    ``min`` over a struct so the choice combines map-side: a key held by a
    third of the rows is reduced in every task before the shuffle.
    """
    rest = list(order) if order is not None else [c for c in df.columns if c != key]
    payload = [c for c in df.columns if c != key and c not in rest]
    fields: list[Column] = []
    for i, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    for j, c in enumerate(payload):
        fields.append(F.col(c).alias(f"p{j}"))
    first = df.groupBy(F.col(key).alias(key)).agg(F.min(F.struct(*fields)).alias("_first"))
    out = {c: F.col(f"_first.v{i}") for i, c in enumerate(rest)}
    out.update({c: F.col(f"_first.p{j}") for j, c in enumerate(payload)})
    return first.select(*(F.col(key) if c == key else out[c].alias(c) for c in df.columns))
