"""Applying a change set to an asset layer snapshot.

Parquet has no MERGE, so a change set is applied by building the next
snapshot: one left join of the layer against its keyed changes and a union
of the inserts.  Rows are never physically deleted; a retirement is status 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon import schemas
from assetrecon.operators.bitmaps import placed_bits, with_marks
from assetrecon.operators.changes import RETIRED, usable

_U = "_chg_"


def inserts_as_assets(inserts: DataFrame) -> DataFrame:
    """Planned inserts in the layer's columns: object id and audit columns open."""
    written = {"asset_" + a: F.col(a) for a in ["service_id"] + schemas.COMPARED_ATTRIBUTES}
    cols = []
    for name, dtype in schemas.ASSET_FIELDS:
        if name in written:
            cols.append(written[name].cast(dtype).alias(name))
        elif name == "asset_status":
            cols.append(F.col("status").cast(dtype).alias(name))
        elif name in ("asset_x", "asset_y"):
            cols.append(F.col(name[len("asset_"):]).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return inserts.select(*cols)


def apply_inserts(assets: DataFrame, inserts: DataFrame) -> DataFrame:
    """The layer with the planned inserts appended (status 0, object id open)."""
    return assets.select(*schemas.ASSET_COLUMNS).unionByName(inserts_as_assets(inserts))


def _keyed_changes(updates: DataFrame | None, retirements: DataFrame | None) -> DataFrame:
    """Updates and retirements as one frame keyed by service id (their keys are disjoint)."""
    frames = []
    if updates is not None:
        frames.append(
            updates.select(
                F.col("service_id").alias(_U + "service_id"),
                F.lit(True).alias(_U + "is_update"),
                *(F.col(a).alias(_U + a) for a in schemas.COMPARED_ATTRIBUTES),
                F.col("status").cast(T.LongType()).alias(_U + "status"),
                F.col("x").alias(_U + "x"),
                F.col("y").alias(_U + "y"),
            )
        )
    if retirements is not None:
        frames.append(
            retirements.select(
                F.col("service_id").alias(_U + "service_id"),
                F.lit(False).alias(_U + "is_update"),
                F.lit(RETIRED).cast(T.LongType()).alias(_U + "status"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def apply_keyed(assets: DataFrame, updates: DataFrame | None = None, retirements: DataFrame | None = None) -> DataFrame:
    """Apply updates and retirements in one left join on the service id.

    An update overwrites the 15 attributes (nulls included) and the status,
    and moves the point only to a usable coordinate; a retirement sets status
    2 and nothing else.  Row count and every other column are unchanged.

    Assets without a service id can match no change; they bypass the join,
    so however many there are they never crowd into one shuffle partition.
    """
    changes = _keyed_changes(updates, retirements)
    keyed = assets.where(F.col("asset_service_id").isNotNull())
    unkeyed = assets.where(F.col("asset_service_id").isNull()).select(*schemas.ASSET_COLUMNS)
    j = keyed.join(changes, keyed["asset_service_id"] == changes[_U + "service_id"], "left")
    hit = F.col(_U + "service_id").isNotNull()
    is_update = hit & F.col(_U + "is_update")
    move = is_update & usable(F.col(_U + "x"), F.col(_U + "y"))
    cols = []
    for name in schemas.ASSET_COLUMNS:
        attr = name[len("asset_"):]
        if updates is not None and attr in schemas.COMPARED_ATTRIBUTES:
            cols.append(F.when(is_update, F.col(_U + attr)).otherwise(F.col(name)).alias(name))
        elif name == "asset_status":
            cols.append(F.when(hit, F.col(_U + "status")).otherwise(F.col(name)).alias(name))
        elif updates is not None and name in ("asset_x", "asset_y"):
            cols.append(F.when(move, F.col(_U + attr)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return j.select(*cols).unionByName(unkeyed)


def apply_updates(assets: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_keyed(assets.select(*schemas.ASSET_COLUMNS), updates=updates)


def apply_retirements(assets: DataFrame, retirements: DataFrame) -> DataFrame:
    return apply_keyed(assets.select(*schemas.ASSET_COLUMNS), retirements=retirements)


def apply_plan(assets: DataFrame, inserts: DataFrame, updates: DataFrame, retirements: DataFrame) -> DataFrame:
    """The next layer snapshot: updates and retirements in one join, then the inserts.

    Inserts carry service ids absent from the layer and updates and
    retirements have disjoint keys, so this equals applying inserts, then
    updates, then retirements one after another.
    """
    kept = apply_keyed(assets.select(*schemas.ASSET_COLUMNS), updates=updates, retirements=retirements)
    return kept.unionByName(inserts_as_assets(inserts))


def apply_change_set(assets: DataFrame, plan: DataFrame) -> DataFrame:
    """The next layer snapshot from a stored change set (one table with an ``action`` column).

    Applying what was written, rather than re-deriving the change set, keeps
    the apply step a single join of the layer with the (much smaller) plan.
    Only assets that the plan may change move to that join.
    """
    action = F.col("action")
    inserts = plan.where(action == "insert").select(*schemas.INSERT_COLUMNS)
    updates = plan.where(action == "update").select(*schemas.UPDATE_COLUMNS)
    retirements = plan.where(action == "retire").select(*schemas.RETIREMENT_COLUMNS)
    changed = placed_bits(plan.where(action != "insert"), "service_id")
    told = with_marks(placed_bits(assets.select(*schemas.ASSET_COLUMNS), "asset_service_id"), changed, "_planned")
    unchanged = told.where(~F.col("_planned")).select(*schemas.ASSET_COLUMNS)
    return apply_plan(told.where("_planned"), inserts, updates, retirements).unionByName(unchanged)
