"""Who held a metered service, and when: readings charged to their holder, and gaps and overlaps of agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.functions.derive import century_date, event_timestamp_from_parts, trimmed_text
from assetrecon.operators.intervals import holder_periods, join_periods
from assetrecon.operators.lookup import text_key
from assetrecon.plans import rules
from assetrecon.plans.extracts import filter_in_service, latest_install_event
from assetrecon.sources.tables import RawTables

SERVICE = ["location_id", "service_type"]


def held_periods(agreements: DataFrame) -> DataFrame:
    """customer_id and period of the agreements that ever held their service.

    A finished agreement counts only with the day it ended; a missing or
    impossible bound of a live one is open.
    """
    start = century_date(*(F.col(f"start_{p}") for p in ("cc", "yy", "mm", "dd")))
    end = century_date(*(F.col(f"end_{p}") for p in ("cc", "yy", "mm", "dd")))
    live = F.coalesce(text_key(F.col("status")).isin(list(rules.SERVICE_STATUSES)), F.lit(False))
    return agreements.select(
        "location_id", text_key(F.col("service_type")).alias("service_type"), "customer_id", live.alias("live"),
        start.alias("start"), end.alias("end"),
    ).where(F.col("live") | F.col("end").isNotNull()).drop("live")


def events_with_holder(meters: DataFrame, events: DataFrame, agreements: DataFrame, holders: DataFrame) -> DataFrame:
    """Every event of a meter since its present installation, with each customer who held its service that day."""
    installed = (
        latest_install_event(events).where("last_event_type = 'INSTALL' and last_event_at is not null")
        .groupBy(text_key(F.col("meter_no")).alias("meter_no")).agg(F.max("last_event_at").alias("installed_at"))
    )
    present = filter_in_service(meters).select(
        text_key(F.col("meter_no")).alias("meter_no"), "location_id", text_key(F.col("service_type")).alias("service_type")
    ).join(installed, "meter_no")
    at = event_timestamp_from_parts(*(F.col(f"event_{p}") for p in ("cc", "yy", "mm", "dd")), F.col("packed_time"))
    since = (
        events.select(text_key(F.col("meter_no")).alias("meter_no"), "event_type", at.alias("event_at"), "reading").distinct()
        .join(present, "meter_no").where("event_at >= installed_at").withColumn("day", F.to_date("event_at"))
    )
    named = holders.select("customer_id", trimmed_text(F.col("name")).alias("customer_name"))
    # Agreements get their names first: events that nobody held have no customer, and would all meet in one task.
    held = held_periods(agreements).join(named, "customer_id", "left")
    return (
        join_periods(since, held, SERVICE, "day")
        .select("meter_no", *SERVICE, "event_type", "event_at", "reading", "customer_id", "customer_name").distinct()
    )


def service_occupancy(meters: DataFrame, agreements: DataFrame) -> DataFrame:
    """When each metered service had no customer, one or several."""
    services = filter_in_service(meters).select("location_id", text_key(F.col("service_type")).alias("service_type")).distinct()
    held = services.join(held_periods(agreements), SERVICE, "left")
    return holder_periods(held, SERVICE, "customer_id")


def holder_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer held the service at each reading, test or change of its present meter."""
    t = RawTables(spark, folder)
    return events_with_holder(t.meter_master, t.meter_event, t.service_agreement, t.account_holder)


def occupancy_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each metered service with the number of customers holding it."""
    t = RawTables(spark, folder)
    return service_occupancy(t.meter_master, t.service_agreement)
