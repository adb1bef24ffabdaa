"""Audits of the asset layer: what a synchronisation changed, and planned changes that never arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.operators.snapshot_diff import snapshot_diff
from assetrecon.plans import jobs
from assetrecon.sources.tables import RawTables

RETIRED = 2


def changed_assets(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Assets that differ between two layers, by object id; new assets have none yet."""
    found = snapshot_diff(older, newer, "asset_object_id", schemas.ASSET_COLUMNS)
    row = F.coalesce("newer", "older")
    return found.select("change", row["asset_object_id"].alias("asset_object_id"), row["asset_service_id"].alias("asset_service_id"), "changed_columns")


def missed_changes(saved: DataFrame, layer: DataFrame) -> DataFrame:
    """Services whose latest planned change does not show in the layer, and what is wrong.

    Several assets of a service are summed up before they meet its change, so
    a service id on many assets costs one row.
    """
    latest = saved.groupBy("service_id").agg(
        F.max(F.struct("run_date", "action", "object_id", "meter_no", "status")).alias("c")
    ).select("service_id", "c.*")
    retired = F.col("status").eqNullSafe(F.lit(RETIRED))
    found = layer.where("service_id is not null").groupBy(F.col("service_id").alias("_service")).agg(
        F.max(retired).alias("some_retired"), F.min(retired).alias("all_retired"),
        F.min("meter_no").alias("least_meter"), F.max("meter_no").alias("greatest_meter"), F.max(F.col("meter_no").isNull()).alias("no_meter"),
    )

    def differs(planned: Column) -> Column:
        known = F.coalesce((F.col("least_meter") != planned) | (F.col("greatest_meter") != planned) | F.col("no_meter"), F.lit(False))
        return F.when(planned.isNull(), F.col("least_meter").isNotNull()).otherwise(known)

    kept = F.col("action").isin("insert", "update")
    fault = (
        F.when(F.col("_service").isNull(), "missing")
        .when((F.col("action") == "retire") & ~F.col("all_retired"), "not retired")
        .when(kept & ~retired & F.col("some_retired"), "still retired")
        .when(kept & differs(F.col("meter_no")), "other meter")
    )
    return latest.join(found, latest["service_id"] == found["_service"], "left").withColumn("fault", fault).where("fault is not null").select(
        "service_id", "run_date", "action", "object_id", "fault"
    )


def changed_since_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Assets that the synchronisation of the layer changed or added."""
    return changed_assets(jobs.assets(spark, folder), jobs.sync_asset_layer(spark, folder))


def unapplied_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Planned changes of saved runs that did not reach the asset layer."""
    t = RawTables(spark, folder)
    return missed_changes(t.saved_change, t.asset_layer)
