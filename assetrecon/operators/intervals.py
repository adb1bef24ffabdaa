"""Joining days to periods, and counting the holders of overlapping periods.

A period holds the days from its start up to, not including, its end; a null
bound is open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days of a stretch of the calendar in which days and periods meet.
BUCKET_DAYS = 730


def holds_a_day(start: str, end: str) -> Column:
    return F.coalesce(F.col(start) < F.col(end), F.lit(True))


def join_periods(days: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, start: str = "start", end: str = "end") -> DataFrame:
    """Each row of ``days`` with every period of its keys that holds its day, or with nulls if none does.

    Both sides meet by key and two-year stretch, so a key with many rows on
    both sides spreads over the calendar, and a day is compared only with
    periods around it.  Open periods reach as far as the days given.  The
    sides may share the key columns only.
    """
    number = F.unix_date(day)
    first, last = days.agg(F.coalesce(F.min(number), F.lit(0)), F.coalesce(F.max(number), F.lit(-1))).first()
    begun = F.greatest(F.unix_date(start), F.lit(first))  # a null bound is passed over
    ended = F.least(F.unix_date(end) - 1, F.lit(last))
    stretches = F.sequence(F.floor(begun / BUCKET_DAYS), F.floor(ended / BUCKET_DAYS))
    right = (
        periods.where(holds_a_day(start, end)).where(begun <= ended)
        .withColumn("_stretch", F.explode(stretches)).withColumnsRenamed({k: f"_{k}" for k in keys})
    )
    met = F.floor(number / BUCKET_DAYS) == F.col("_stretch")
    for k in keys:
        met &= F.col(k) == F.col(f"_{k}")
    met &= F.coalesce(F.col(start) <= F.col(day), F.lit(True)) & F.coalesce(F.col(day) < F.col(end), F.lit(True))
    return days.join(right, met, "left").drop("_stretch", *(f"_{k}" for k in keys))


def holder_periods(periods: DataFrame, keys: Sequence[str], holder: str, start: str = "start", end: str = "end") -> DataFrame:
    """For each key, its longest stretches of days with the same number of distinct holders, as ``holders``.

    Stretches before the first and after the last period count as well, with
    null bounds, so they cover all days.  Rows with a null holder only make
    their key known.  Before anything is ordered, rows are reduced to one per
    holder and start and then to one per day, so no key holds more of them
    than the calendar has days.
    """
    open_start, open_end = -(1 << 40), 1 << 40
    held = periods.where(F.col(holder).isNotNull()).where(holds_a_day(start, end)).groupBy(
        *keys, holder, F.coalesce(F.unix_date(start), F.lit(open_start)).alias("from")
    ).agg(F.max(F.coalesce(F.unix_date(end), F.lit(open_end))).alias("to"))
    # Of overlapping periods of one holder, each counts from where the earlier ones have ended.
    earlier = Window.partitionBy(*keys, holder).orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    apart = held.withColumn("from", F.greatest("from", F.max("to").over(earlier))).where("from < to")
    steps = apart.select(*keys, F.col("from").alias("at"), F.lit(1).alias("step")).union(
        apart.where(F.col("to") < open_end).select(*keys, "to", F.lit(-1))
    ).union(periods.select(*keys, F.lit(open_start), F.lit(0)))
    changes = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step")).where((F.col("step") != 0) | (F.col("at") == open_start))
    ordered = Window.partitionBy(*keys).orderBy("at")

    def bound(day: Column) -> Column:
        return F.when(day > open_start, F.date_from_unix_date(day.cast("int")))

    return changes.select(
        *keys, bound(F.col("at")).alias("period_start"), bound(F.lead("at").over(ordered)).alias("period_end"),
        F.sum("step").over(ordered).alias("holders"),
    )
