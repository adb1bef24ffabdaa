"""Records that got mixed up: shared radios and registers, services under a new number, devices far from their asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.functions.conform import blank_to_null
from assetrecon.operators.components import Store, components
from assetrecon.operators.nearest import distance
from assetrecon.operators.quantiles import quantiles
from assetrecon.operators.typos import similar_pairs
from assetrecon.plans import jobs
from assetrecon.plans.field_work import placed, stored_run
from assetrecon.plans.runs import TableStore
from assetrecon.session import work_root
from assetrecon.sources.snapshots import new_attempt_id

# How many quartile distances above the upper quartile a device is out of place.
FAR_OUT = 3.0


def tangled_groups(billing: DataFrame, devices: DataFrame, store: Store) -> DataFrame:
    """Records of each group tied by shared radios or registers that holds more than one service, radio or register."""
    records = store("records", (
        billing.select(F.lit("billing").alias("source"), "service_id", "radio", "register").distinct()
        .union(devices.select(F.lit("device"), F.lit(None).cast("string"), "radio", "register").distinct())
    ))
    # Named so that the least node of a group is its smallest register, or else its smallest radio.
    register, radio = F.concat(F.lit("register "), "register"), F.concat(F.lit("radio "), "radio")
    ranked = [F.concat(F.lit("1"), register), F.concat(F.lit("2"), radio)]
    tied = components(records.select(ranked[0].alias("a"), ranked[1].alias("b")), store)
    grouped = store("grouped", (
        records.withColumn("node", F.coalesce(*ranked)).where("node is not null").join(tied, "node", "left")
        .withColumn("group_id", F.substr(F.coalesce("group", "node"), F.lit(2))).drop("node", "group")
    ))
    several = F.lit(False)
    for c in ("service_id", "radio", "register"):
        several |= F.coalesce(F.min(c) < F.max(c), F.lit(False))
    tangled = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_records"), several.alias("tangled")).where("tangled")
    return grouped.join(tangled, "group_id").select("group_id", "source", "service_id", "radio", "register", "group_records")


def plain_address(address: Column) -> Column:
    """An address without regard to letter case and the number of blanks."""
    return blank_to_null(F.trim(F.regexp_replace(F.lower(address), " +", " ")))


def renumbered(services: DataFrame, assets: DataFrame) -> DataFrame:
    """Services and assets that seem to be one thing under two service ids.

    They have the same meter, or the same service type and an address that
    differs by one typo at most, but never in a number.
    """
    def described(df: DataFrame, prefix: str) -> DataFrame:
        plain = plain_address(F.col(f"{prefix}address"))
        numbers = F.array_join(F.filter(F.split(plain, " "), lambda word: word.rlike("[0-9]")), " ")
        return df.withColumns({f"{prefix}plain": plain, "numbers": numbers})

    service, asset = ["service_id", "address"], ["asset_service_id", "asset_object_id", "asset_address"]
    by_meter = services.select(*service, "meter_no").join(assets.select(*asset, F.col("asset_meter_no").alias("meter_no")), "meter_no")
    by_address = similar_pairs(
        described(services.select(*service, "service_type"), ""),
        described(assets.select(*asset, F.col("asset_service_type").alias("service_type")), "asset_"),
        ["service_type", "numbers"], "plain", "asset_plain",
    )
    found = by_meter.select(*service, *asset, F.lit(True).alias("same_meter"), F.lit(False).alias("same_address")).union(
        by_address.select(*service, *asset, F.lit(False), F.lit(True))
    )
    return found.groupBy(*service, *asset).agg(F.max("same_meter").alias("same_meter"), F.max("same_address").alias("same_address")).select(
        "service_id", "asset_service_id", "asset_object_id", "same_meter", "same_address", "address", "asset_address"
    )


def out_of_place(services: DataFrame) -> DataFrame:
    """Services whose device lies unusually far from their asset, by the quartiles of all distances.

    ``services`` is read several times, so pass a stored table.
    """
    apart = services.withColumn("distance_ft", distance(F.col("x"), F.col("y"), F.col("asset_x"), F.col("asset_y")))
    found = quantiles(apart, "distance_ft", [0.25, 0.75])
    limit = found[1] + FAR_OUT * (found[1] - found[0]) if found else 0.0
    return apart.where(F.col("distance_ft") > limit).select("service_id", "asset_object_id", "radio", "distance_ft")


def tangled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows and devices tied together by shared radios or registers, one group for each mix-up."""
    store = TableStore(spark, work_root(spark, "mix_ups", new_attempt_id()))
    return tangled_groups(jobs.billing(spark, folder), jobs.devices(spark, folder), store)


def renumbered_services(spark: SparkSession, folder: str) -> DataFrame:
    """Services new to the layer that are an existing asset under another service id."""
    run, store = stored_run(spark, folder)
    known = run.assets.select(F.col("asset_service_id").alias("service_id")).where("service_id is not null")
    new = run.billing_with_devices.where("service_id is not null").join(known, "service_id", "left_anti")
    return renumbered(store("new_services", new.select("service_id", "meter_no", "service_type", "address")), run.target_only)


def displaced_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Services whose device and asset lie unusually far apart."""
    run, store = stored_run(spark, folder)
    services = run.matched_to_target.where(placed("x", "y", "asset_x", "asset_y"))
    return out_of_place(store("placed_services", services.select("service_id", "asset_object_id", "radio", "x", "y", "asset_x", "asset_y")))
