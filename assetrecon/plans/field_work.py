"""Reports that tell field crews where to look.

Agreement of the sources by reading route, the likely place of devices that
billing does not know, and neighbours whose meters seem swapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.operators.nearest import distance, nearest_points
from assetrecon.plans import jobs
from assetrecon.plans.reconcile import Reconciliation, reconcile
from assetrecon.plans.runs import TableStore
from assetrecon.session import work_root
from assetrecon.sources.snapshots import new_attempt_id


def stored_run(spark: SparkSession, folder: str, services: bool = False) -> tuple[Reconciliation, TableStore]:
    """The reconciliation of a folder whose shared tables are stored once, and their store.

    The table of all ``services`` is stored for reports that read it several
    times.  Others read it once, and then only the columns that they need move.
    """
    store = TableStore(spark, work_root(spark, "field_work", new_attempt_id()))
    billing = store("billing", jobs.billing(spark, folder))

    def shared(name: str, df: DataFrame) -> DataFrame:
        return store(name, df) if services or name != "services_and_assets" else df

    return reconcile(billing, jobs.devices(spark, folder), jobs.assets(spark, folder), materialize=shared), store


def placed(*columns: str) -> Column:
    """Whether all coordinates are finite and none is null or zero."""
    ok = F.lit(True)
    for c in columns:
        ok &= F.coalesce((F.col(c) != 0) & (F.abs(c) < float("inf")), F.lit(False))
    return ok


def coverage(run: Reconciliation) -> DataFrame:
    """Per reading route: services, those with a device, a point and an asset, and planned changes."""
    devices = run.clean_devices.kept.select(F.col("radio").alias("_radio"), F.col("register").alias("_register"), F.lit(1).alias("device"))
    known = (
        run.assets.select(F.col("asset_service_id").alias("_service"), F.lit("layer").alias("place"))
        .union(run.inserts.select("service_id", F.lit("insert")))
        .union(run.updates.select("service_id", F.lit("update")))
        .groupBy("_service")
        .agg(*[F.max(F.when(F.col("place") == p, 1)).alias(p) for p in ("layer", "insert", "update")])
    )
    services = run.billing_with_devices
    rows = services.join(
        devices, services["radio"].eqNullSafe(devices["_radio"]) & services["register"].eqNullSafe(devices["_register"]), "left"
    ).join(known, services["service_id"].eqNullSafe(known["_service"]), "left")
    return rows.groupBy("cycle_route").agg(
        F.count(F.lit(1)).alias("services"),
        F.count("device").alias("with_device"),
        F.count(F.when((F.col("x") != 0) & (F.col("y") != 0), 1)).alias("with_point"),
        F.count("layer").alias("in_layer"),
        F.count("insert").alias("inserts"),
        F.count("update").alias("updates"),
    )


def nearest_candidate(devices: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each device (radio, register, x, y) with the nearest of the ``candidates``, however far.

    Candidates have service_id, asset_object_id, asset_x and asset_y.  Ties go
    to the smallest service id; without candidates the device stays alone.
    """
    at_point = candidates.groupBy(F.col("asset_x").alias("px"), F.col("asset_y").alias("py")).agg(
        F.min(F.struct("service_id", "asset_object_id")).alias("asset")
    )
    best = (
        nearest_points(devices, at_point).join(at_point, ["px", "py"])
        .groupBy("x", "y").agg(F.min(F.struct("asset", "distance")).alias("best"))
    )
    return devices.join(best, ["x", "y"], "left").select(
        "radio", "register", "best.asset.service_id", "best.asset.asset_object_id", F.col("best.distance").alias("distance_ft")
    )


def swapped_pairs(services: DataFrame) -> DataFrame:
    """Pairs of services where each one's asset is nearest to the other's device, and not to its own.

    ``services`` has service_id, the device's x and y and the asset's asset_x
    and asset_y.  Services that share one asset point are never a pair.
    """
    own = distance(F.col("x"), F.col("y"), F.col("asset_x"), F.col("asset_y"))
    services = services.withColumn("own_ft", own)
    points = services.select(F.col("asset_x").alias("px"), F.col("asset_y").alias("py"))
    astray = services.join(nearest_points(services, points, known="own_ft"), ["x", "y"]).where("own_ft > distance")
    columns = ["service_id", "asset_x", "asset_y", "px", "py", "own_ft", "distance"]
    a = astray.select(*columns).toDF("service_a", "ax", "ay", "bx", "by", "a_own_ft", "a_other_ft")
    b = astray.select(*columns).toDF("service_b", "bx", "by", "ax", "ay", "b_own_ft", "b_other_ft")
    return a.join(b, ["ax", "ay", "bx", "by"]).where("service_a < service_b").select(
        "service_a", "service_b", "a_own_ft", "a_other_ft", "b_own_ft", "b_other_ft"
    )


def coverage_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """How far billing, devices and the asset layer agree on each reading route."""
    return coverage(stored_run(spark, folder, services=True)[0])


def locate_unmatched_devices(spark: SparkSession, folder: str) -> DataFrame:
    """For each device unknown to billing, the nearest asset whose service lacks a device."""
    run, store = stored_run(spark, folder)
    devices = run.unmatched_devices.where(placed("x", "y")).select("radio", "register", "x", "y")
    keys = run.clean_devices.kept.select("radio", "register")
    matched = run.matched_to_target.where(placed("asset_x", "asset_y"))
    lacking = matched.join(
        keys, matched["radio"].eqNullSafe(keys["radio"]) & matched["register"].eqNullSafe(keys["register"]), "left_anti"
    )
    return nearest_candidate(
        store("located_devices", devices),
        store("lacking_assets", lacking.select("service_id", "asset_object_id", "asset_x", "asset_y")),
    )


def crossed_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring services whose meters seem swapped in billing."""
    run, store = stored_run(spark, folder)
    services = run.matched_to_target.where(placed("x", "y", "asset_x", "asset_y"))
    return swapped_pairs(store("placed_services", services.select("service_id", "x", "y", "asset_x", "asset_y")))
