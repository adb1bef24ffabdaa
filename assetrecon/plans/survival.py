"""How long meters of each make stay in service, from their install and removal events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetrecon.functions.derive import event_timestamp_from_parts
from assetrecon.operators.lookup import code_lookup, text_key
from assetrecon.operators.sequences import with_next
from assetrecon.plans import rules
from assetrecon.sources.tables import RawTables

AUDIT_WAREHOUSE = "AM"
DAYS_IN_YEAR = 365


def stays(meters: DataFrame, events: DataFrame, codes: DataFrame, as_of: dt.date) -> DataFrame:
    """meter_make, whole years and whether it was removed, for each time that a meter was installed.

    A stay lasts until the meter's next install or removal, or until
    ``as_of``.  Only a removal ends it; the others are cut off.
    """
    makes = code_lookup(codes, rules.CODE_APP, rules.MAKE_CODES, "meter_make", "_code")
    known = meters.where(F.coalesce(F.trim("warehouse") != AUDIT_WAREHOUSE, F.lit(True))).select(
        text_key(F.col("meter_no")).alias("meter_no"), text_key(F.col("make_code")).alias("_code")
    ).join(makes, "_code", "left").drop("_code")
    at = event_timestamp_from_parts(*(F.col(f"event_{p}") for p in ("cc", "yy", "mm", "dd")), F.col("packed_time"))
    moves = (
        events.where(F.col("event_type").isin("S", "O"))
        .select(text_key(F.col("meter_no")).alias("meter_no"), at.alias("event_at"), "event_type")
        .where(F.col("event_at") < F.lit(as_of)).distinct().join(known, "meter_no").withColumn("year", F.year("event_at"))
    )
    # As text, a removal (O) comes before an install (S) of the same time.
    ended = with_next(moves, ["meter_no"], "year", ["event_at", "event_type"], "then").where("event_type = 'S'")
    days = F.date_diff(F.coalesce(F.to_date("then.event_at"), F.lit(as_of)), F.to_date("event_at"))
    return ended.select(
        "meter_make", F.floor(days / DAYS_IN_YEAR).alias("age_years"), F.coalesce(F.col("then.event_type") == "O", F.lit(False)).alias("removed")
    )


def survival(ended: DataFrame) -> DataFrame:
    """Share of each make's meters still in service after each age, counting those cut off up to their age.

    Stays are first counted by make and age, so what is ordered has a row a year.
    """
    counts = ended.groupBy("meter_make", "age_years").agg(F.count(F.lit(1)).alias("stays"), F.count_if("removed").alias("removed"))
    ages = counts.groupBy("meter_make").agg(F.max("age_years").alias("oldest")).select(
        F.col("meter_make").alias("make"), F.explode(F.sequence(F.lit(0).cast("long"), "oldest")).alias("age")
    )
    make = Window.partitionBy("make").orderBy("age")
    later = make.rowsBetween(0, Window.unboundedFollowing)
    return (
        ages.join(counts, F.col("make").eqNullSafe(F.col("meter_make")) & (F.col("age") == F.col("age_years")), "left")
        .select("make", "age", F.sum("stays").over(later).alias("at_risk"), F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))
        .withColumn("survival", F.product(1 - F.col("removed") / F.col("at_risk")).over(make))
        .withColumnsRenamed({"make": "meter_make", "age": "age_years"})
    )


def meter_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of each make's meters by years in service."""
    t = RawTables(spark, folder)
    return survival(stays(t.meter_master, t.meter_event, t.code_value, rules.DEFAULT_AS_OF))
