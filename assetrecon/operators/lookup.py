"""Lookups against the billing system's dimension tables.

The billing database compares CHAR columns ignoring trailing blanks, so every
text join key here is right-trimmed on both sides; leading blanks and case
still count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon.functions.conform import blank_to_null
from assetrecon.functions.derive import century_date


def text_key(c: Column) -> Column:
    """A CHAR join key: trailing blanks ignored, everything else significant."""
    return F.rtrim(c)


def small_dimension(df: DataFrame) -> DataFrame:
    """A dimension expected to be small (a code table), left to the planner's size check.

    No hint is given: Catalyst broadcasts the side when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and AQE does so from the
    measured size at run time; a dimension that outgrows the threshold keeps
    a shuffle join instead of overloading every executor.
    """
    return df


def effective_on(
    agreements: DataFrame,
    as_of: dt.date,
    statuses: Sequence[str],
    status_col: str = "status",
    start_parts: Sequence[str] = ("start_cc", "start_yy", "start_mm", "start_dd"),
    end_parts: Sequence[str] = ("end_cc", "end_yy", "end_mm", "end_dd"),
) -> DataFrame:
    """Agreements with an allowed status in force on ``as_of``: start <= day < end.

    Bounds come from century-flag parts; a missing or impossible bound is open.
    Adds ``start_date`` and ``end_date``.
    """
    day = F.lit(as_of).cast(T.DateType())
    start = century_date(*(F.col(c) for c in start_parts))
    end = century_date(*(F.col(c) for c in end_parts))
    return (
        agreements.withColumns({"start_date": start, "end_date": end})
        .where(text_key(F.col(status_col)).isin(list(statuses)))
        .where(F.col("start_date").isNull() | (F.col("start_date") <= day))
        .where(F.col("end_date").isNull() | (day < F.col("end_date")))
    )


def pivot_attributes(
    eav: DataFrame,
    types: Mapping[str, str],
    key: str = "meter_no",
    type_col: str = "attr_type",
    value_col: str = "value",
) -> DataFrame:
    """One row per key with the greatest text value of each attribute type.

    Values compare right-trimmed in byte order, so '9' beats '10'; the result
    is trimmed with '' as null.  One aggregate serves every type, and it
    combines map-side before the shuffle.  The key column is right-trimmed.
    """
    kind = text_key(F.col(type_col))
    value = text_key(F.col(value_col))
    aggs = [
        blank_to_null(F.trim(F.max(F.when(kind == t, value)))).alias(name) for t, name in types.items()
    ]
    return (
        eav.where(kind.isin(list(types)))
        .groupBy(text_key(F.col(key)).alias(key))
        .agg(*aggs)
    )


def code_lookup(codes: DataFrame, app: str, code_type: str, out: str, code_out: str = "_code") -> DataFrame:
    """(right-trimmed code, trimmed description) pairs of one application and code type.

    A null or blank description gives null.  Rows of other applications or
    types never match.  Identical copies of a code row collapse.
    """
    return (
        codes.where((text_key(F.col("app")) == app) & (text_key(F.col("code_type")) == code_type))
        .select(text_key(F.col("code")).alias(code_out), blank_to_null(F.trim(F.col("description"))).alias(out))
        .distinct()
    )


def latest_per_key(events: DataFrame, key: Column, order: Column) -> DataFrame:
    """Rows whose ``order`` value equals the greatest of their ``key`` group; ties kept.

    Rows with a null ``order`` are dropped first.  ``rank() == 1`` lets Spark
    insert a partial WindowGroupLimit before the shuffle, so each task sends
    only its own leaders per key: a key holding a tenth of all rows does not
    travel whole to one task.
    """
    w = Window.partitionBy(key).orderBy(order.desc())
    return events.where(order.isNotNull()).withColumn("_rank", F.rank().over(w)).where(
        F.col("_rank") == 1
    ).drop("_rank")
