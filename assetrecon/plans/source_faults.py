"""Reports on faults of the sources themselves, for the people who keep them.

Re-sent feed records, meter events out of sequence, agreements that overlap
and assets whose planned changes go back and forth between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetrecon.functions.conform import blank_to_null
from assetrecon.functions.derive import century_date, event_type_name
from assetrecon.operators.lookup import text_key
from assetrecon.plans import rules
from assetrecon.plans.extracts import install_events
from assetrecon.sources.tables import read_table


def resent_records(feed: DataFrame) -> DataFrame:
    """Feed records sent more than once, or sent after older records of the same device.

    Rows with one record id are copies of one record.  ``earlier_records``
    counts the device's records with a smaller stamp and
    ``original_record_id`` names the first of them.  Records without a radio
    belong to no device, so they skip the comparison.
    """
    records = (
        feed.groupBy("record_id")
        .agg(
            F.min(F.struct(blank_to_null(F.col("radio_id")).alias("radio"), blank_to_null(F.col("meter_number")).alias("register"), "record_ts")).alias("r"),
            (F.count(F.lit(1)) - 1).alias("copies"),
        )
        .select("record_id", "r.*", "copies")
    )
    # Within a month records are ranked; earlier months come in as a count and a first record each.
    device = ["radio", "register", "month"]
    dated = records.where("radio is not null and record_ts is not null").withColumns(
        {"register": F.coalesce("register", F.lit("")), "month": F.substring("record_ts", 1, 6)}
    )
    months = dated.groupBy(*device).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("record_ts", "record_id")).alias("first"))
    so_far = Window.partitionBy("radio", "register").orderBy("month")
    before = months.select(
        *device, F.coalesce(F.sum("n").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min("first").over(so_far)["record_id"].alias("_first"),
    )
    within = F.rank().over(Window.partitionBy(*device).orderBy("record_ts")) - 1
    compared = (
        dated.withColumn("within", within).join(before, device)
        .withColumns({"register": blank_to_null(F.col("register")), "earlier_records": F.col("before") + F.col("within")})
        .drop("month", "within", "before")
    )
    # Undated records are neither earlier nor later than others.
    alone = records.where("radio is null or record_ts is null").withColumns(
        {"earlier_records": F.lit(0).cast("long"), "_first": F.lit(None).cast("string")}
    )
    return (
        compared.unionByName(alone).where("copies > 0 or earlier_records > 0")
        .select(
            "record_id", "radio", "register", "record_ts", "copies", "earlier_records",
            F.when(F.col("earlier_records") > 0, F.col("_first")).alias("original_record_id"),
        )
    )


def event_sequence_faults(meter_event: DataFrame) -> DataFrame:
    """Install or removal events that follow an event of the same type of their meter.

    Events are compared within each month; the first of a month is compared
    with the last event of the meter's month before.  So a test meter with a
    large share of all events is spread over many tasks.
    """
    events = (
        install_events(meter_event).where("event_key is not null")
        .select(text_key(F.col("meter_no")).alias("meter_no"), F.substring("event_key", 1, 19).alias("clock"), "event_type")
        .distinct()
        .withColumn("month", F.substring("clock", 1, 7))
    )
    # At one clock the removal (O) comes before the install (S), which is also their order as text.
    event = F.struct("clock", "event_type")
    months = events.groupBy("meter_no", "month").agg(F.max(event).alias("last"))
    carried = months.select(
        F.col("meter_no").alias("_meter"), F.col("month").alias("_month"),
        F.lag("last").over(Window.partitionBy("meter_no").orderBy("month")).alias("carried"),
    )
    within = F.lag(event).over(Window.partitionBy("meter_no", "month").orderBy("clock", "event_type"))
    rows = events.withColumn("within", within)
    joined = rows.join(carried, rows["meter_no"].eqNullSafe(carried["_meter"]) & (rows["month"] == carried["_month"]))
    before = F.coalesce("within", "carried")
    return joined.where(before["event_type"] == F.col("event_type")).select(
        "meter_no", event_type_name(F.col("event_type")).alias("event_type"), F.col("clock").alias("event_clock"),
        before["clock"].alias("previous_clock"),
    )


def agreement_overlaps(agreements: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Pairs of agreements by which two customers hold one service on the same days.

    An agreement holds the days from its start up to, not including, its end;
    a missing or impossible bound is open.  ``current`` tells whether the
    pair shares the day ``as_of``.
    """
    start = century_date(*(F.col(f"start_{p}") for p in ("cc", "yy", "mm", "dd")))
    end = century_date(*(F.col(f"end_{p}") for p in ("cc", "yy", "mm", "dd")))

    def holds_a_day(first: str, stop: str):
        return F.coalesce(F.col(first) < F.col(stop), F.lit(True))

    held = (
        agreements.where(text_key(F.col("status")).isin(list(rules.SERVICE_STATUSES)))
        .select("location_id", text_key(F.col("service_type")).alias("service_type"), "customer_id", start.alias("start"), end.alias("end"))
        .where(holds_a_day("start", "end"))
    )
    service = ["location_id", "service_type"]
    pairs = held.toDF(*service, "customer_a", "start_a", "end_a").join(held.toDF(*service, "customer_b", "start_b", "end_b"), service)
    day = F.lit(as_of)
    return (
        pairs.where("customer_a < customer_b")
        .withColumns({"overlap_start": F.greatest("start_a", "start_b"), "overlap_end": F.least("end_a", "end_b")})
        .where(holds_a_day("overlap_start", "overlap_end"))
        .select(
            *service, "customer_a", "customer_b", "overlap_start", "overlap_end",
            (F.coalesce(F.col("overlap_start") <= day, F.lit(True)) & F.coalesce(day < F.col("overlap_end"), F.lit(True))).alias("current"),
        )
    )


def change_history(saved: DataFrame) -> DataFrame:
    """Each service's planned changes by run, with the change before and whether it turned.

    A service has one change per run, so its history is as short as the list
    of runs.  ``revivals`` counts how often it came back after a retirement.
    """
    service = Window.partitionBy("service_id")
    by_run = service.orderBy("run_date")
    retired, was_retired = F.col("action") == "retire", F.coalesce(F.col("previous_action") == "retire", F.lit(False))
    turn = F.when(retired & ~was_retired, "retired").when(~retired & was_retired, "revived")
    return (
        saved.select("service_id", "run_date", "action", "object_id", "status", "changed_fields").distinct()
        .withColumns({"previous_run_date": F.lag("run_date").over(by_run), "previous_action": F.lag("action").over(by_run)})
        .withColumn("turn", turn)
        .withColumn("revivals", F.count(F.when(F.col("turn") == "revived", 1)).over(service))
    )


def device_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that the vendor sent again."""
    return resent_records(read_table(spark, folder, "device_feed"))


def meter_event_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Meters whose install and removal events do not alternate."""
    return event_sequence_faults(read_table(spark, folder, "meter_event"))


def overlapping_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Services that two customers hold on the same days."""
    return agreement_overlaps(read_table(spark, folder, "service_agreement"))


def asset_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Planned changes of each service over all saved runs."""
    return change_history(read_table(spark, folder, "saved_change"))
